"""DuckDB SQL equivalents of the decoders, used to build the reference queries that verify the jobs."""

from __future__ import annotations

from tillwatch.schemas import RAW_PAYMENT_SCHEMA, TRANSACTION_SCHEMA, Fields

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_CSV_VALUE_PATTERNS = {
    "string": ".*",
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
}


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a JSON object, otherwise null."""
    return f"if(try(json_type({text})) = 'OBJECT', {text}, NULL)"


def json_field(document: str, path: str, dtype: str) -> str:
    """Build SQL to extract the value at the SQL expression ``path`` if its JSON type fits ``dtype``."""
    text = f"json_extract_string({document}, {path})"
    if dtype == "string":
        return f"if(json_type({document}, {path}) = 'VARCHAR', {text}, NULL)"
    type_check = f"json_type({document}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if dtype != "double":
        type_check += f" AND try_cast({text} AS DOUBLE) % 1 = 0"
    return f"if({type_check}, try_cast({text} AS {dtype}), NULL)"


def json_fields(document: str, fields: Fields) -> str:
    """Build a select list that extracts the top-level ``fields`` of ``document``."""
    return ", ".join(
        f'{json_field(document, repr(name), dtype)} AS "{name}"'
        for name, dtype in fields.items()
    )


def try_parse_timestamp(text: str) -> str:
    well_formed = f"regexp_full_match({text}, '{_DATE_PATTERN}[ T]{_TIME_PATTERN}Z?')"
    return f"if({well_formed}, try_cast({text} AS TIMESTAMP), NULL)"


def session_of_day(timestamp: str) -> str:
    session_names = "['late_night', 'morning', 'afternoon', 'evening']"
    return f"coalesce({session_names}[hour({timestamp}) // 6 + 1], 'evening')"


def with_parsed_times(payments_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        {try_parse_timestamp("trans_date_trans_time")} AS trans_date_trans_time,
        if(regexp_full_match(dob, '{_DATE_PATTERN}'), try_cast(dob AS DATE), NULL) AS dob)
    FROM ({payments_sql})"""


def push_messages(topic: str, fields: Fields) -> str:
    """Build a query with one row per base64 message, including each decoding step and ``fields``."""
    return f"""
    SELECT *, {json_fields("object", fields)}
    FROM (SELECT *, {json_object("text")} AS object
    FROM (SELECT *, try(decode(bytes)) AS text
    FROM (SELECT *, if(length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*=?=?'),
                       try(from_base64(data)), NULL) AS bytes
    FROM (SELECT message_id, publish_time, data, count(*) AS deliveries
          FROM {topic} GROUP BY ALL))))"""


def _csv_value(position: int, dtype: str) -> str:
    text = f"nullif(texts[{position}], '')"
    value = f"try_cast({text} AS {dtype.removesuffix('_ntz')})"
    return (
        f"if(regexp_full_match({text}, '{_CSV_VALUE_PATTERNS[dtype]}'), {value}, NULL)"
    )


_CSV_VALUES = ", ".join(
    f'{_csv_value(position, dtype)} AS "{name}"'
    for position, (name, dtype) in enumerate(TRANSACTION_SCHEMA.items(), 1)
)
_CSV_IS_VALID = " AND ".join(
    f"""(texts[{position}] = '' OR "{name}" IS NOT NULL)"""
    for position, name in enumerate(TRANSACTION_SCHEMA, 1)
)

VALID_EXPORT_LINES = f"""
SELECT * EXCLUDE (texts)
FROM (SELECT *, {_CSV_VALUES}
FROM (SELECT line_id, file_name,
             list_transform(regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1),
                            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS texts
      FROM export_lines WHERE regexp_full_match(',' || line, '(,{_CSV_FIELD_PATTERN}){{23}}')))
WHERE {_CSV_IS_VALID}"""

REQUESTS = f"""
SELECT *, coalesce(trans_date_trans_time <> '', false) AS accepted
FROM (SELECT *, {json_fields("object", {"Id": "bigint", **RAW_PAYMENT_SCHEMA})}
FROM (SELECT *, {json_object("body")} AS object FROM inlet_requests))"""

ACCEPTED_REQUESTS = f"""
SELECT *, {session_of_day(try_parse_timestamp("trans_date_trans_time"))} AS trans_session
FROM ({REQUESTS}) WHERE accepted"""

TRANSACTION_MESSAGES = with_parsed_times(
    push_messages("raw_messages", RAW_PAYMENT_SCHEMA)
)

_RESULT_SCHEMA = {
    "trans_num": "string",
    "amt": "double",
    "probability": "double",
    "predictions": "double",
}

RESULT_MESSAGES = f"""
SELECT *, {json_fields("object", _RESULT_SCHEMA)}
FROM (SELECT DISTINCT *, {json_object("data")} AS object FROM result_messages)"""

VERDICTS = f"SELECT * FROM ({RESULT_MESSAGES}) WHERE predictions IN (0, 1)"

FEATURE_MESSAGES = """
SELECT message_id,
       if(len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0,
          elements, NULL) AS elements
FROM (SELECT message_id,
             CASE try(json_type(text)) WHEN 'OBJECT' THEN [text::JSON]
                                       WHEN 'ARRAY' THEN json_extract(text, '$[*]') END AS elements
FROM (SELECT DISTINCT message_id, try(decode(data)) AS text FROM feature_messages))"""

FEATURE_RECORDS = f"""
SELECT message_id, (generate_subscripts(elements, 1) - 1)::INT AS record_no,
       unnest(elements) AS record
FROM ({FEATURE_MESSAGES})"""
