"""DuckDB reference SQL for the image queries."""

_PIXELS_CTE = """
WITH usable AS (
    SELECT * FROM images
    WHERE height > 0 AND width > 0 AND octet_length(bgr) = 3::HUGEINT * height * width
), pixels AS (
    SELECT image_id, ((place - 1) // width)::INT AS y, ((place - 1) % width)::INT AS x,
           ('0x' || digits[5:6])::INT AS red, ('0x' || digits[3:4])::INT AS green,
           ('0x' || digits[1:2])::INT AS blue
    FROM (SELECT image_id, width, unnest(parts) AS digits, generate_subscripts(parts, 1) AS place
          FROM (SELECT image_id, width, regexp_extract_all(hex(bgr), '.{6}') AS parts FROM usable))
)"""

READ_IMAGE_PIXELS = f"{_PIXELS_CTE} SELECT *, 255 AS alpha FROM pixels"

IMAGE_GRAY_AND_ALPHA = f"""{_PIXELS_CTE}
SELECT image_id, y, x, (299 * red + 587 * green + 114 * blue + 500) // 1000 AS gray,
       if(gray > 250, 0, 255) AS alpha
FROM pixels
"""

RESIZE_IMAGES = f"""{_PIXELS_CTE}, targets AS (
    SELECT image_id, k // 128 AS ty, k // 4 % 32 AS tx,
           greatest(0, least(height - 1, (ty + 0.5) * height / 32 - 0.5)) AS sy,
           greatest(0, least(width - 1, (tx + 0.5) * width / 32 - 0.5)) AS sx,
           floor(sy)::INT + k // 2 % 2 AS y, floor(sx)::INT + k % 2 AS x,
           (1 - abs(y - sy)) * (1 - abs(x - sx)) AS weight
    FROM (SELECT image_id, height, width, unnest(range(32 * 32 * 4))::INT AS k FROM usable)
)
SELECT image_id, ty AS y, tx AS x, floor(sum(weight * COLUMNS('^(red|green|blue)$')) + 0.5)::INT
FROM targets JOIN pixels USING (image_id, y, x) GROUP BY image_id, ty, tx
"""

CROP_REGIONS = f"""{_PIXELS_CTE}
SELECT box_id, p.y - b.y AS crop_y, p.x - b.x AS crop_x, image_id, red, green, blue
FROM boxes AS b JOIN pixels AS p USING (image_id)
WHERE parent_id IS NULL AND crop_y >= 0 AND crop_y < h AND crop_x >= 0 AND crop_x < w
"""

ANNOTATE_DETECTIONS = f"""{_PIXELS_CTE}, faces AS (
    SELECT * FROM boxes WHERE parent_id IS NULL AND w > 0 AND h > 0
), drawn AS (
    SELECT image_id, box_id AS face_id, 0 AS eye, box_id, x::BIGINT AS x, y::BIGINT AS y, w, h
    FROM faces
    UNION ALL
    SELECT e.image_id, f.box_id, 1, e.box_id, f.x::BIGINT + e.x, f.y::BIGINT + e.y, e.w, e.h
    FROM boxes AS e JOIN faces AS f ON e.parent_id = f.box_id AND e.image_id = f.image_id
    WHERE e.w > 0 AND e.h > 0
)
SELECT image_id, p.y AS py, p.x AS px, box_id, 255 - 255 * eye AS red, 255 * eye AS green, 0 AS blue
FROM drawn AS b JOIN pixels AS p USING (image_id)
WHERE p.x BETWEEN b.x - 1 AND b.x + w + 1 AND p.y BETWEEN b.y - 1 AND b.y + h + 1
  AND NOT (p.x > b.x AND p.x < b.x + w AND p.y > b.y AND p.y < b.y + h)
QUALIFY row_number() OVER (
    PARTITION BY image_id, p.y, p.x ORDER BY face_id DESC, eye DESC, box_id DESC) = 1
"""

ABSOLUTE_BOXES = """
SELECT eye.box_id, eye.image_id, eye.parent_id,
       face.x + eye.x AS x0, face.y + eye.y AS y0, x0 + eye.w AS x1, y0 + eye.h AS y1
FROM boxes AS eye JOIN boxes AS face ON eye.parent_id = face.box_id AND eye.image_id = face.image_id
WHERE face.parent_id IS NULL
"""

OVERLAY_PLACEMENT = """
WITH eyes AS (
    SELECT eye.*, eye.x + floor(eye.w / 2)::INT AS cx,
           row_number() OVER (PARTITION BY face.box_id ORDER BY eye.x, eye.box_id) AS place
    FROM boxes AS eye
    JOIN boxes AS face ON eye.parent_id = face.box_id AND eye.image_id = face.image_id
    WHERE face.parent_id IS NULL
)
SELECT a.parent_id AS face_id, a.image_id, a.box_id AS first_eye_id, b.box_id AS second_eye_id,
       2 * abs(b.cx - a.cx) AS overlay_w,
       (overlay_w::BIGINT * layer.height // layer.width)::INT AS overlay_h,
       least(a.cx, b.cx) - overlay_w // 4 + 20 AS gx, least(a.y, b.y) - overlay_h // 2 + 60 AS gy
FROM eyes AS a JOIN eyes AS b ON a.parent_id = b.parent_id AND a.place = 1 AND b.place = 2
LEFT JOIN images AS picture ON picture.image_id = a.image_id
LEFT JOIN images AS layer
       ON layer.image_id = picture.overlay_id AND layer.height > 0 AND layer.width > 0
"""

OVERLAY_DESCENT_FRAMES = f"""
SELECT face_id, frame_no, gx, trunc((gy + overlay_h) * frame_no / 29 - overlay_h)::INT AS gy,
       overlay_w, overlay_h
FROM (SELECT *, unnest(range(30))::INT AS frame_no FROM ({OVERLAY_PLACEMENT}))
WHERE overlay_h IS NOT NULL
"""
