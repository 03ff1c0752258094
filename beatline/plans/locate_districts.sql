WITH shapes AS (
    SELECT feature_no, properties.DISTRICT AS name,
           CASE geometry::JSON->>'$.type'
               WHEN 'Polygon' THEN [(geometry::JSON->'$.coordinates')::DOUBLE[][][]]
               WHEN 'MultiPolygon' THEN (geometry::JSON->'$.coordinates')::DOUBLE[][][][]
           END AS parts
    FROM district_shapes WHERE properties.DISTRICT IS NOT NULL
), polygons AS (
    SELECT feature_no, name, generate_subscripts(parts, 1) AS part, unnest(parts) AS rings FROM shapes
), rings AS (
    SELECT feature_no, name, part, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM polygons
), corners AS (
    SELECT *, unnest(range(1, len(points))) AS i FROM rings
), edges AS (
    SELECT feature_no, name, part, ring, points[i][1] AS x1, points[i][2] AS y1, points[i + 1][1] AS x2, points[i + 1][2] AS y2
    FROM corners
), records AS (
    SELECT DISTINCT ON (row_id) row_id, upper(police_district) AS recorded_region, latitude, longitude,
           latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AS present
    FROM incident_reports
), around AS (
    SELECT row_id, feature_no, name, part, ring
    FROM records JOIN edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE present AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY ALL HAVING count(*) % 2 = 1
), inside AS (
    SELECT row_id, name FROM around GROUP BY row_id, feature_no, name, part HAVING max(ring) = 1
), located AS (
    SELECT row_id, list(DISTINCT name ORDER BY name) AS names FROM inside GROUP BY row_id
), found AS (
    SELECT row_id, recorded_region, CASE WHEN present THEN coalesce(names, []) END AS located_in
    FROM records LEFT JOIN located USING (row_id)
)
SELECT row_id, recorded_region, located_in,
       coalesce(recorded_region, CASE WHEN len(located_in) = 1 THEN located_in[1] END) AS region_id,
       CASE WHEN recorded_region IN (SELECT name FROM shapes) THEN list_contains(located_in, recorded_region) END AS agrees
FROM found
