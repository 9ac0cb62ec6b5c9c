-- uses: identity_time_windows
-- A first run is a full build.
SELECT * FROM identity_time_windows
