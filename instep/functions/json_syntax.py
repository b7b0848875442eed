"""SQL expressions that validate and split JSON text of any size in the JVM.

Spark's JSON parsers reject deeply nested documents and very long strings, keys and numbers, and
they round numbers. These expressions avoid those limits by keeping values as raw text. Each is a
SQL lambda, so its argument is evaluated once no matter how often it is referenced.

Lambdas here must not capture variables from an enclosing lambda, because Spark cannot pass such
values to Python.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers and atomic groups keep matching linear and avoid stack overflows.
STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'

_STRICT_STRING = r'"(?:(?>[^"\\\x00-\x1F]+)|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_VALID_TOKEN_SEQUENCE = rf"\A(?:[\[\]{{}}:, \t\n\r]|{_STRICT_STRING}|{_SCALAR})*+\z"
_WHITESPACE = " \t\n\r"

# A random sentinel that cannot occur in the data, used to check that all input was parsed.
_END_SENTINEL = uuid.uuid4().hex


def apply_sql_lambda(lambda_sql: str, value: Column) -> Column:
    """Apply a SQL lambda to a value."""
    return F.call_function("transform", F.array(value), F.expr(lambda_sql))[0]


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _grammar_check_sql() -> str:
    """Build SQL that validates token order and matches brackets on a stack.

    The text is first reduced to an outline in which every value is 0, and the `{` or `,` before
    a key becomes `<` or `;` respectively.
    """
    outline = "text"
    for pattern, token in [
        (STRING, '"'),
        (_SCALAR, "0"),
        (r"\s++", ""),
        (r'\{":', "<"),
        (',":', ";"),
        (r'"|\[]|\{}', "0"),
    ]:
        outline = f"regexp_replace({outline}, r'{pattern}', '{token}')"
    is_well_formed = r"""
        outline RLIKE r'\A[\[<]*+0[]}]*+(?:[,;][\[<]*+0[]}]*+)*+\z'
        AND '' <=> aggregate(split(replace(outline, '0'), ''), '', (opened, token) -> CASE
            WHEN token IN ('[', '<', '') THEN token || opened
            WHEN NOT startswith(opened, IF(token IN (',', ']'), '[', '<')) THEN NULL
            WHEN token IN (',', ';') THEN opened
            ELSE substr(opened, 2) END)"""
    return f"text RLIKE r'{_VALID_TOKEN_SEQUENCE}' AND {_let('outline', outline, is_well_formed)}"


def _split_children_sql(max_regex_depth: int = 8) -> str:
    """Build SQL that splits an array into elements, or an object into alternating keys and values.

    A single regex extracts the children. A child nested deeper than `max_regex_depth` yields an
    empty match, which triggers a fallback that tracks bracket depth.
    """
    nested_pattern = "(?!)"
    for _ in range(max_regex_depth):
        nested_pattern = (
            rf'[\[{{](?:{STRING}|(?>[^"\[\]{{}}]+)|{nested_pattern})*+[]}}]'
        )
    child_pattern = rf"(?:\A[\[{{]|\G[,:])\s*+(?:({STRING}|(?>[\w.+-]+)|{nested_pattern})\s*+|(?![]}}]))"

    # Number of tokens between consecutive top-level delimiters (separators and brackets).
    gaps = """
        aggregate(tokens, named_struct('depth', 0, 'run', 0, 'gaps', array_repeat(0, 0)),
            (seen, token) -> IF(
                seen.depth = 0 OR seen.depth = 1 AND token IN (',', ':', ']', '}'),
                named_struct('depth', 1, 'run', 0, 'gaps', seen.gaps || array(seen.run)),
                named_struct(
                    'depth', seen.depth + int(token IN ('[', '{')) - int(token IN (']', '}')),
                    'run', seen.run + 1,
                    'gaps', seen.gaps))).gaps"""
    delimiter_mask = (
        f"flatten(transform({gaps}, gap -> array_repeat(false, gap) || array(true)))"
    )
    delimited = f"array_join(zip_with(tokens, {delimiter_mask}, (token, own) -> IF(own, char(1), token)), '')"
    token_pattern = rf'(?:{STRING}|(?>[^"\[\]{{}},:]+))++|.'
    tokens = (
        f"regexp_extract_all(btrim(found.text, '{_WHITESPACE}'), r'{token_pattern}', 0)"
    )
    parts = _let("tokens", tokens, f"split(btrim({delimited}, char(1)), char(1))")
    fallback = f"transform({parts}, piece -> btrim(piece, '{_WHITESPACE}'))"
    matches = f"named_struct('text', text, 'items', regexp_extract_all(text, r'{child_pattern}'))"
    return _let(
        "found",
        matches,
        f"IF(array_contains(found.items, ''), {fallback}, found.items)",
    )


def _unquote_sql(quoted: str) -> str:
    """Build SQL that decodes a JSON string. Strings with escapes use `from_json`, chunked if long."""
    chunk_pattern = r"(?s)\G(?:\\u[dD][89abAB]..\\u....|\\u....|\\.|.){65536}+(?=.)"
    chunked = f"""regexp_replace({quoted}, r'{chunk_pattern}', '$0","')"""
    chunk_array = (
        f"'[' || IF(octet_length({quoted}) > 65536, {chunked}, {quoted}) || ']'"
    )
    decoded = f"array_join(from_json({chunk_array}, 'array<string>'), '')"
    return rf"""IF(contains({quoted}, r'\'), {decoded}, replace({quoted}, '"'))"""


def _convert_json_nulls_sql(values: str) -> str:
    return f"transform({values}, item -> IF(item = 'null', NULL, item))"


def _members() -> str:
    """Build SQL that maps keys to values. Only objects with duplicate keys are merged per member."""
    keys, values = (
        f"filter(children, (child, n) -> n % 2 = {parity})" for parity in (0, 1)
    )
    keys = f"transform({keys}, quoted -> {_unquote_sql('quoted')})"
    keys_and_values = (
        f"named_struct('keys', {keys}, 'items', {_convert_json_nulls_sql(values)})"
    )
    as_map = """
        IF(size(array_distinct(own.keys)) = size(own.keys), map_from_arrays(own.keys, own.items),
            transform_values(
                aggregate(
                    zip_with(own.keys, own.items, (key, item) -> map(key, array(item))),
                    CAST(map() AS map<string, array<string>>),
                    (built, one) -> map_zip_with(built, one, (key, old, new) -> coalesce(new, old))
                ),
                (key, boxed) -> boxed[0]))"""
    return _let("own", _let("children", _split_children_sql(), keys_and_values), as_map)


# Spark's parser handles most inputs. Those it rejects may be malformed or just exceed its limits,
# so they fall back to the grammar check.
IS_VALID_SQL = f"""text -> text IS NOT NULL AND (
    try_variant_get(try_parse_json('[' || text || ',"{_END_SENTINEL}"]'), '$[1]', 'string')
        <=> '{_END_SENTINEL}'
    OR {_grammar_check_sql()})"""

# Parses a single JSON value as a variant. Returns null if Spark's parser rejects the text.
PARSE_VARIANT_SQL = "text -> " + _let(
    "marked",
    f"""try_parse_json('[' || text || ',"{_END_SENTINEL}"]')""",
    f"""IF(try_variant_get(marked, '$[1]', 'string') = '{_END_SENTINEL}',
        variant_get(marked, '$[0]'), NULL)""",
)

# These expect valid JSON without leading whitespace, and return null for other JSON types.
OBJECT_MEMBERS_SQL = f"text -> IF(startswith(text, '{{'), {_members()}, NULL)"
ARRAY_ELEMENTS_SQL = f"text -> IF(startswith(text, '['), {_convert_json_nulls_sql(_split_children_sql())}, NULL)"
UNQUOTE_SQL = f"""text -> IF(startswith(text, '"'), {_unquote_sql("text")}, NULL)"""
