-- The status of every comma-separated line, and the values of the good ones.
WITH split AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda field: trim(field, ' ')) AS fields
    FROM flat_lines
),
parsed AS (
    SELECT *, list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(field, '[+-]?([0-9]+|[0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(field AS DOUBLE)
    END) AS numbers
    FROM split
),
checked AS (
    SELECT *, CASE
        WHEN line_text IS NULL OR trim(line_text, ' ') = '' THEN 'blank'
        WHEN list_transform(fields, lambda field: lower(field)) = ['v1', 'v2', 'w'] THEN 'header'
        WHEN len(fields) <> 3 THEN 'bad_width'
        WHEN len(list_filter(numbers, lambda x: isfinite(x))) < 3 THEN 'bad_number'
        ELSE 'ok'
    END AS status
    FROM parsed
)
SELECT
    line_id, file_name, status,
    CASE WHEN status = 'ok' THEN numbers[1] END AS v1,
    CASE WHEN status = 'ok' THEN numbers[2] END AS v2,
    CASE WHEN status = 'ok' THEN numbers[3] END AS w
FROM checked
