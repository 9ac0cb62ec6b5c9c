-- uses: identity_change_detector
-- A first run is a full build.
SELECT * FROM identity_change_detector
