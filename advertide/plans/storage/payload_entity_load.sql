SELECT
    msg_partition,
    msg_offset,
    id,
    payload ->> '$.data.source' AS source,
    payload ->> '$.data.geo.place_id' AS place_id,
    CASE WHEN len(numbers) = 2 AND list_count(numbers) = 2 THEN numbers[1] END AS longitude,
    CASE WHEN len(numbers) = 2 AND list_count(numbers) = 2 THEN numbers[2] END AS latitude,
    len(payload -> '$.data.entities.hashtags[*]') AS hashtags,
    len(payload -> '$.data.entities.urls[*]') AS urls,
    len(payload -> '$.data.entities.urls[*].images[*]') AS images,
    len(payload -> '$.matching_rules[*]') AS rules
FROM (
    SELECT *, try_cast(payload -> '$.data.geo.coordinates.coordinates' AS DOUBLE[]) AS numbers
    FROM records
)
WHERE text IS NOT NULL
