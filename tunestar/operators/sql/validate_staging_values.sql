SELECT 'staging_events' AS table_name, 'artist' AS column_name, CAST(count(*) FILTER (WHERE "artist" IS NOT NULL AND strlen(rtrim(CAST("artist" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'auth' AS column_name, CAST(count(*) FILTER (WHERE "auth" IS NOT NULL AND strlen(rtrim(CAST("auth" AS VARCHAR), ' ')) > 10) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'firstName' AS column_name, CAST(count(*) FILTER (WHERE "firstName" IS NOT NULL AND strlen(rtrim(CAST("firstName" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE "gender" IS NOT NULL AND strlen(rtrim(CAST("gender" AS VARCHAR), ' ')) > 1) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'itemInSession' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(count(*) FILTER (WHERE "itemInSession" < -32768 OR "itemInSession" > 32767 OR "itemInSession" <> floor("itemInSession")) AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'lastName' AS column_name, CAST(count(*) FILTER (WHERE "lastName" IS NOT NULL AND strlen(rtrim(CAST("lastName" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'length' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(count(*) FILTER (WHERE "length" IS NOT NULL AND NOT isnan("length") AND "length" <> floor("length")) AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'level' AS column_name, CAST(count(*) FILTER (WHERE "level" IS NOT NULL AND strlen(rtrim(CAST("level" AS VARCHAR), ' ')) > 4) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'location' AS column_name, CAST(count(*) FILTER (WHERE "location" IS NOT NULL AND strlen(rtrim(CAST("location" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'method' AS column_name, CAST(count(*) FILTER (WHERE "method" IS NOT NULL AND strlen(rtrim(CAST("method" AS VARCHAR), ' ')) > 3) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'page' AS column_name, CAST(count(*) FILTER (WHERE "page" IS NOT NULL AND strlen(rtrim(CAST("page" AS VARCHAR), ' ')) > 20) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'registration' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(count(*) FILTER (WHERE "registration" IS NOT NULL AND NOT isnan("registration") AND "registration" <> floor("registration")) AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'sessionId' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(count(*) FILTER (WHERE "sessionId" < -32768 OR "sessionId" > 32767 OR "sessionId" <> floor("sessionId")) AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'song' AS column_name, CAST(count(*) FILTER (WHERE "song" IS NOT NULL AND strlen(rtrim(CAST("song" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE "status" IS NOT NULL AND strlen(rtrim(CAST("status" AS VARCHAR), ' ')) > 3) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'ts' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut
UNION ALL SELECT 'staging_events' AS table_name, 'userAgent' AS column_name, CAST(count(*) FILTER (WHERE "userAgent" IS NOT NULL AND strlen(rtrim(CAST("userAgent" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_events' AS table_name, 'userId' AS column_name, CAST(count(*) FILTER (WHERE "userId" IS NOT NULL AND strlen(rtrim(CAST("userId" AS VARCHAR), ' ')) > 18) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM listen_events
UNION ALL SELECT 'staging_songs' AS table_name, 'num_songs' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(count(*) FILTER (WHERE "num_songs" < -32768 OR "num_songs" > 32767 OR "num_songs" <> floor("num_songs")) AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE "artist_id" IS NOT NULL AND strlen(rtrim(CAST("artist_id" AS VARCHAR), ' ')) > 18) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'artist_latitude' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(count(*) FILTER (WHERE "artist_latitude" IS NOT NULL AND NOT isnan("artist_latitude") AND "artist_latitude" <> floor("artist_latitude")) AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'artist_longitude' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(count(*) FILTER (WHERE "artist_longitude" IS NOT NULL AND NOT isnan("artist_longitude") AND "artist_longitude" <> floor("artist_longitude")) AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'artist_location' AS column_name, CAST(count(*) FILTER (WHERE "artist_location" IS NOT NULL AND strlen(rtrim(CAST("artist_location" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'artist_name' AS column_name, CAST(count(*) FILTER (WHERE "artist_name" IS NOT NULL AND strlen(rtrim(CAST("artist_name" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'song_id' AS column_name, CAST(count(*) FILTER (WHERE "song_id" IS NOT NULL AND strlen(rtrim(CAST("song_id" AS VARCHAR), ' ')) > 18) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'title' AS column_name, CAST(count(*) FILTER (WHERE "title" IS NOT NULL AND strlen(rtrim(CAST("title" AS VARCHAR), ' ')) > 256) AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'duration' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(0 AS BIGINT) AS out_of_range, CAST(count(*) FILTER (WHERE "duration" IS NOT NULL AND NOT isnan("duration") AND "duration" <> floor("duration")) AS BIGINT) AS fraction_cut FROM song_records
UNION ALL SELECT 'staging_songs' AS table_name, 'year' AS column_name, CAST(0 AS BIGINT) AS too_wide, CAST(count(*) FILTER (WHERE "year" < -32768 OR "year" > 32767 OR "year" <> floor("year")) AS BIGINT) AS out_of_range, CAST(0 AS BIGINT) AS fraction_cut FROM song_records
