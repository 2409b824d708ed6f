"""SQL expressions for strict RFC 4180 field parsing and multiline record detection.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. The
loader needs per-file headers and must identify malformed lines, so it uses these instead.
"""

from tillwatch.functions.sql import Sql, literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+'

# For compatibility with other CSV writers, a quote that does not start a field is literal text.
_LENIENT_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_LENIENT_RECORD = rf"\A(?!\x{{FEFF}}){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'(?:{_LENIENT_FIELD},)*+"{_QUOTED_CONTENT}\z'

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_SURROUNDING_WHITESPACE = r"(?U)\A\s+|\s+\z"


def split_fields(line: Sql) -> Sql:
    """Split a line into fields without enclosing quotes. Return null if it is empty or malformed."""
    return f"""CASE
        WHEN {line} = '' THEN NULL
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {literal(_RECORD)}
            THEN regexp_extract_all(',' || {line}, {literal(_FIELD_AFTER_COMMA)})
        END"""


def unescape_field(field: Sql) -> Sql:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return f"""replace({field}, '""', '"')"""


def opens_multiline_record(line: Sql) -> Sql:
    """Check whether the first line of a record ends inside a quoted field."""
    pattern = rf"\A\x{{FEFF}}?+{_UNTERMINATED_RECORD}"
    return f"""contains({line}, '"') AND {line} RLIKE {literal(pattern)}"""


def continues_multiline_record(line: Sql) -> Sql:
    """Check whether a line that starts inside a quoted field ends inside that or a later one."""
    pattern = rf'\A{_QUOTED_CONTENT}(?:\z|",{_UNTERMINATED_RECORD})'
    return f"""NOT contains({line}, '"') OR {line} RLIKE {literal(pattern)}"""


def closes_multiline_record(line: Sql) -> Sql:
    """Check whether a line that starts inside a quoted field closes it and ends the record."""
    pattern = rf'\A{_QUOTED_CONTENT}"(?:,{_LENIENT_FIELD})*+\r?\z'
    return f"{line} RLIKE {literal(pattern)}"


def normalize_quoting(record: Sql) -> Sql:
    """Quote and escape unquoted fields that contain literal quotes, so the record can be split."""
    fields = f"regexp_extract_all(',' || {record}, {literal(f',({_LENIENT_FIELD})')})"
    escaped_field = (
        """IF(instr(field, '"') > 1, '"' || replace(field, '"', '""') || '"', field)"""
    )
    needs_quoting = f"{record} NOT RLIKE {literal(_RECORD)} AND {record} RLIKE {literal(_LENIENT_RECORD)}"
    normalized = f"array_join(transform({fields}, field -> {escaped_field}), ',')"
    return (
        f"""IF(contains({record}, '"') AND {needs_quoting}, {normalized}, {record})"""
    )


def parse_header(line: Sql) -> Sql:
    """Parse a header into trimmed, lowercase column names. Return an empty array if malformed."""
    fields = split_fields(f"regexp_replace({line}, {literal(_BYTE_ORDER_MARK)}, '')")
    column_name = f"lower(regexp_replace({unescape_field('field')}, {literal(_SURROUNDING_WHITESPACE)}, ''))"
    return f"coalesce(transform({fields}, field -> {column_name}), array())"
