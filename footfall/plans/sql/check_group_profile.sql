WITH measures AS (
    SELECT model, count(completion_tokens)::DOUBLE AS at_least_one,
           count(DISTINCT apiinitiated)::DOUBLE AS not_constant,
           count(anonymous_customer_id) / count(*) AS not_null_proportion,
           count(DISTINCT apiinitiated)::DOUBLE AS distinct_equal,
           count(DISTINCT email)::DOUBLE AS distinct_greater,
           count(DISTINCT ts::DATE)::DOUBLE AS distinct_less,
           count(DISTINCT prompt_token)::DOUBLE AS distinct_between,
           count(DISTINCT uuid) / count(*) AS unique_proportion
    FROM model_usage GROUP BY model
)
SELECT check_name, model, observed
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (model)) INTO NAME check_name VALUE observed)
WHERE CASE check_name
    WHEN 'at_least_one' THEN observed = 0
    WHEN 'not_constant' THEN observed = 1
    WHEN 'not_null_proportion' THEN observed < 0.75
    WHEN 'distinct_equal' THEN observed <> 2
    WHEN 'distinct_greater' THEN observed <= 10
    WHEN 'distinct_less' THEN observed >= 150
    WHEN 'distinct_between' THEN observed NOT BETWEEN 5 AND 2000
    WHEN 'unique_proportion' THEN observed < 0.995
END
