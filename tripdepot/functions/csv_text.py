"""Parse and format CSV records: comma-separated, with quotes doubled inside quoted fields.

Spark's CSV reader tolerates stray quotes, padding and partial dates, and does not report which
field made a line malformed. A bulk load needs strict validation and field-level errors, so lines
are parsed with these SQL expressions instead.
"""

# Possessive quantifiers keep matching linear in the field length.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: str, num_fields: int) -> str:
    """Return SQL that splits ``line`` into an array of unquoted fields.

    The array has ``num_fields`` elements only if the line has exactly that many fields.
    """
    quoted_fields = f"regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)"
    unquote_expr = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z'
            THEN transform({quoted_fields}, f -> {unquote_expr})
        ELSE array() END"""


def quote_field(field: str) -> str:
    """Return SQL that quotes and escapes ``field`` if it contains a comma, quote or line break."""
    return rf"""IF({field} RLIKE r'[",\r\n]', '"' || replace({field}, '"', '""') || '"', {field})"""
