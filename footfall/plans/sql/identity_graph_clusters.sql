-- uses: revealing_events
WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'device:' || anonymous_customer_id AS a, 'customer:' || customer AS b, customer
    FROM revealing_events
), links AS (
    SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs
), labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT b, customer FROM pairs
    UNION ALL
    SELECT links.b, min(labels.label)
    FROM labels
    JOIN links ON links.a = labels.node
    LEFT JOIN recurring.labels known ON known.node = links.b
    WHERE known.label IS NULL OR labels.label < known.label
    GROUP BY links.b
), nodes AS (
    SELECT split_part(node, ':', 1) AS node_type, substr(node, instr(node, ':') + 1) AS node_id,
           label AS cluster_id
    FROM labels
)
SELECT *,
       count(*) FILTER (node_type = 'customer') OVER (PARTITION BY cluster_id) AS cluster_customers,
       count(*) FILTER (node_type = 'device') OVER (PARTITION BY cluster_id) AS cluster_devices
FROM nodes
