-- Boundary features with the district name promoted to the id and the geometry type read.
SELECT feature_no, properties.DISTRICT AS id,
       json_extract_string(geometry, '$.type') AS geometry_type, geometry
FROM district_shapes
