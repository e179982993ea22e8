"""DuckDB SQL equivalents of the loaders."""

_ID_FIELD = "if(dataset IN ('review', 'user'), dataset, 'business') || '_id'"


def _parse_objects_sql(table: str, order_col: str, json_col: str) -> str:
    return f"""
    SELECT dataset, {order_col} AS position, {json_col} AS raw,
        CASE WHEN json_valid({json_col}) AND regexp_matches({json_col}, '^[[:space:]]*[{{]')
            THEN {json_col} END AS doc,
        json_extract_string(doc, {_ID_FIELD}) AS id
    FROM {table}"""


LINES = _parse_objects_sql("json_lines", "line_id", "line")
DOCUMENTS = _parse_objects_sql("collection_docs", "object_id", "document")


def _latest_records_sql(source: str, dataset: str) -> str:
    return f"""
    SELECT * FROM ({source}) WHERE dataset = '{dataset}' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1"""


def _text(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _text_fields(*fields: str) -> str:
    return ", ".join(f"{_text(field)} AS {field}" for field in fields)


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


def _integer_field(field: str) -> str:
    return _cast_if_matches(_text(field), "-?[0-9]+", "BIGINT")


def _extended_json_integer_field(field: str) -> str:
    paths = (f'{field}."$numberInt"', f'{field}."$numberLong"', field)
    return f"coalesce({', '.join(map(_integer_field, paths))})"


def _double_field(field: str) -> str:
    return _cast_if_matches(_text(field), "-?[0-9][0-9.eE+-]*", "DOUBLE")


def _date_field(field: str) -> str:
    return _cast_if_matches(_text(field), "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def _extended_json_date_field(field: str) -> str:
    timestamp = _text(f'{field}."$date"')
    return f"make_timestamp(epoch_us(try_cast({timestamp} AS TIMESTAMPTZ)))::DATE"


def _array_field(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'ARRAY' THEN {_text(field + '[*]')} END"


JSON_REVIEWS = f"""
SELECT {_text_fields("review_id", "business_id", "user_id")}, {_text("text")} AS review_text,
    ({_integer_field("useful")})::DOUBLE AS label
FROM ({_latest_records_sql(LINES, "review")})"""

JSON_BUSINESSES = f"""
SELECT {_text_fields("business_id", "name", "address", "city", "state")},
    {_double_field("latitude")} AS latitude, {_double_field("longitude")} AS longitude,
    {_double_field("stars")} AS stars, {_integer_field("is_open")} AS is_open,
    {_array_field("categories")} AS categories, {_array_field("attributes")} AS attributes,
    {_array_field("hours")} AS hours
FROM ({_latest_records_sql(LINES, "business")})"""

JSON_USERS = f"""
SELECT {_text_fields("user_id", "name")}, {_date_field("member_since")} AS member_since,
    {_integer_field("fans")} AS fans,
    list_filter({_array_field("elite")}, lambda entry: entry IS DISTINCT FROM 'None') AS elite,
    list_filter({_array_field("friends")}, lambda entry: entry IS DISTINCT FROM 'None') AS friends
FROM ({_latest_records_sql(LINES, "user")})"""

JSON_CHECKINS = f"""
SELECT business_id, entry[:3] AS weekday, split_part(entry[5:], ':', 1)::INT AS hour,
    sum(split_part(entry, ':', 2)::BIGINT)::BIGINT AS checkins
FROM (SELECT id AS business_id, unnest({_array_field("time")}) AS entry FROM ({_latest_records_sql(LINES, "checkin")}))
WHERE regexp_full_match(entry, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([01]?[0-9]|2[0-3]):[0-9]+')
GROUP BY ALL"""

JSON_TIPS = f"""
SELECT {_text_fields("business_id", "user_id")}, {_date_field("date")} AS tip_date,
    {_text("text")} AS tip_text, {_integer_field("likes")} AS likes
FROM ({LINES}) WHERE dataset = 'tip' AND id IS NOT NULL"""

COLLECTION_REVIEWS = f"""
SELECT id AS review_id, position AS object_id, {_text_fields("business_id", "user_id")},
    coalesce({_extended_json_date_field("date")}, {_date_field("date")}) AS review_date,
    {_text("text")} AS review_text, {_extended_json_integer_field("useful")}::DOUBLE AS label
FROM ({_latest_records_sql(DOCUMENTS, "review")})"""

COLLECTION_RECORD_COUNTS = f"""
WITH judged AS (
    SELECT dataset,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN id IS NULL THEN 'keyless'
            WHEN dataset = 'tip' OR position = max(position) OVER (PARTITION BY dataset, id)
            THEN 'loaded' ELSE 'superseded' END AS fate,
        CASE dataset WHEN 'review' THEN {_extended_json_integer_field("useful")}
            WHEN 'business' THEN {_extended_json_integer_field("is_open")}
            WHEN 'user' THEN {_extended_json_integer_field("fans")}
            WHEN 'tip' THEN {_extended_json_integer_field("likes")}
            ELSE len({_array_field("time")}) END AS value
    FROM ({DOCUMENTS}) WHERE dataset IN ('review', 'business', 'user', 'checkin', 'tip'))
SELECT dataset, count(*) AS documents,
    count(*) FILTER (fate = 'malformed') AS malformed,
    count(*) FILTER (fate = 'keyless') AS keyless,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'loaded') AS loaded,
    coalesce(sum(value) FILTER (fate = 'loaded'), 0)::BIGINT AS control_total
FROM judged GROUP BY dataset"""

FIELD_TYPES = f"""
WITH objects AS (
    SELECT dataset, doc, count(*) OVER (PARTITION BY dataset) AS records
    FROM ({LINES}) WHERE doc IS NOT NULL),
members AS (
    SELECT dataset, records, field, nullif(json_type(doc, '$."' || field || '"'), 'NULL') AS type
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM objects))
SELECT dataset, field,
    CASE WHEN bool_and(type IN ('BIGINT', 'UBIGINT')) THEN 'integer'
        WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(type = 'BOOLEAN') THEN 'boolean' WHEN bool_and(type = 'ARRAY') THEN 'array'
        WHEN bool_and(type = 'OBJECT') THEN 'struct' ELSE 'string' END AS kind,
    records, count(type) AS filled
FROM members GROUP BY dataset, field, records"""

_COMPARED_COLUMNS = ("business_id", "user_id", "review_text", "label")
_DIFFERENCES = ", ".join(
    f"CASE WHEN files.{name} IS DISTINCT FROM store.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

SOURCE_MISMATCHES = f"""
SELECT * FROM (
    SELECT coalesce(files.review_id, store.review_id) AS review_id,
        CASE WHEN store.review_id IS NULL THEN 'only_json'
            WHEN files.review_id IS NULL THEN 'only_collection' ELSE 'different' END AS status,
        CASE WHEN status = 'different' THEN concat_ws(',', {_DIFFERENCES}) END AS differing_fields,
        files.label AS json_label, store.label AS collection_label
    FROM ({JSON_REVIEWS}) files
    FULL JOIN ({COLLECTION_REVIEWS}) store ON files.review_id = store.review_id)
WHERE differing_fields IS DISTINCT FROM ''"""
