"""Rewrite oversized JSON to fit the limits of Spark's parser, which still validates all of it.

The parser rejects nesting deeper than 1,000 levels, numbers of more than 1,000 digits and keys of
more than 50,000 characters. Long numbers are quoted, long keys are replaced by their hash, and
deeply nested values are parsed separately and packed into base64 strings.
"""

from __future__ import annotations

import uuid

from runsift.functions.convert import JSON_NUMBER

# A random marker that is unknown to producers, so it cannot collide with document content.
SENTINEL = uuid.uuid4().hex

_PACKED_MARKER = f"packed {SENTINEL}"

# Input shorter than this cannot exceed any parser limit.
_MIN_OVERSIZED_LENGTH = 1000

# A multiple of three, the depth of one nested bool query, so that rules are split between clauses.
_MAX_CHUNK_DEPTH = 600

# Matches a string with an optional colon, a run without quotes or brackets, or a single character.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[^"\[\]{}]++|.'
_LONG_NUMBER = (
    rf"(?<![\w.+-])(?=[\d.eE+-]{{{_MIN_OVERSIZED_LENGTH // 2}}})({JSON_NUMBER})(?!\s*:)"
)

# SQL for the name in a key ``token``, and for the change in nesting depth caused by a token.
_KEY_SQL = "string(try_parse_json(left(token, length(token) - 1)))"
_DEPTH_DELTA_SQL = (
    "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
)


def rewrite_within_parser_limits(column: str) -> str:
    """Build SQL that rewrites the JSON in ``column`` to fit the parser's limits.

    The result is valid JSON if and only if the input is. Input too short to exceed a limit
    returns null.
    """
    tokens_sql = f"""transform(regexp_extract_all({column}, r'{_TOKEN_PATTERN}', 0), token -> CASE
        WHEN octet_length(token) < {_MIN_OVERSIZED_LENGTH} THEN token
        WHEN NOT startswith(token, '"') THEN regexp_replace(token, r'{_LONG_NUMBER}', '"$1"')
        WHEN endswith(token, ':') AND length({_KEY_SQL}) > {_MIN_OVERSIZED_LENGTH}
            THEN concat('"{SENTINEL}', sha2({_KEY_SQL}, 256), '":')
        ELSE token END)"""
    rewritten_sql = (
        f"transform(array({tokens_sql}), tokens -> {_pack_deep_values()})[0]"
    )
    return (
        f"if(octet_length({column}) > {_MIN_OVERSIZED_LENGTH}, {rewritten_sql}, NULL)"
    )


def extract_raw_object(column: str, key: str) -> str:
    """Build SQL that extracts the raw text of the object under a top-level key.

    Input too short to exceed a parser limit returns null.
    """
    member_sql = f"""aggregate(
        tokens,
        struct(0 AS seen, 0 AS depth, int(NULL) AS since, int(NULL) AS until),
        (scan, token) -> struct(
            scan.seen + 1,
            scan.depth + {_DEPTH_DELTA_SQL},
            if(scan.depth = 1 AND endswith(token, ':') AND {_KEY_SQL} = '{key}',
               scan.seen + 1, scan.since),
            if(scan.since > 0 AND scan.until IS NULL AND scan.depth = 2 AND token = '}}',
               scan.seen + 1, scan.until)),
        scan -> array_join(slice(tokens, scan.since + 1, scan.until - scan.since), ''))"""
    extracted_sql = f"transform(array(regexp_extract_all({column}, r'{_TOKEN_PATTERN}', 0)), tokens -> {member_sql})[0]"
    is_long = f"octet_length({column}) > {_MIN_OVERSIZED_LENGTH}"
    return rf"if({is_long}, regexp_substr({extracted_sql}, r'(?s)\A\s*\{{.*'), NULL)"


def unpack_variant(variant: str) -> str:
    """Build SQL that decodes a packed nested value and leaves other variants unchanged."""
    text_sql = f"string({variant})"
    return f"""if(
        try_variant_get({variant}, '$.bool') IS NULL AND startswith({text_sql}, '{_PACKED_MARKER}'),
        try_parse_json(string(unbase64(substr({text_sql}, {len(_PACKED_MARKER) + 1})))),
        {variant})"""


def _pack_deep_values() -> str:
    """Build SQL that reassembles ``tokens``, packing values every ``_MAX_CHUNK_DEPTH`` levels."""
    outer_depth = f"(scan.depth + least({_DEPTH_DELTA_SQL}, 0))"
    is_boundary = f"{_DEPTH_DELTA_SQL} != 0 AND {outer_depth} > 0 AND {outer_depth} % {_MAX_CHUNK_DEPTH} = 0"
    split_pos = f"scan.seen - least({_DEPTH_DELTA_SQL}, 0)"
    # Each segment is a token range, plus whether a packed value opens (1) or closes (-1) at its end.
    segments_sql = f"""aggregate(
        tokens,
        CAST(struct(0, 0, 0, array()) AS struct<seen: int, depth: int, since: int,
            found: array<struct<since: int, until: int, step: int>>>),
        (scan, token) -> struct(
            scan.seen + 1,
            scan.depth + {_DEPTH_DELTA_SQL},
            if({is_boundary}, {split_pos}, scan.since),
            if({is_boundary},
               array_append(scan.found, struct(scan.since, {split_pos} AS until, {_DEPTH_DELTA_SQL} AS step)),
               scan.found)),
        scan -> array_append(scan.found, struct(scan.since, scan.seen AS until, 0 AS step)))"""
    chunk_sql = "concat(open[0], array_join(slice(tokens, it.since + 1, it.until - it.since), ''))"
    packed_sql = rf"""concat('"{_PACKED_MARKER}', replace(base64(binary({chunk_sql})), '\r\n'), '"')"""
    return f"""aggregate({segments_sql}, array(''), (open, it) -> CASE it.step
        WHEN 1 THEN concat(array('', {chunk_sql}), slice(open, 2, size(open)))
        WHEN -1 THEN concat(
            array(concat(open[1], if(try_parse_json({chunk_sql}) IS NULL, NULL, {packed_sql}))),
            slice(open, 3, size(open)))
        ELSE array(if(size(open) = 1, {chunk_sql}, NULL)) END)[0]"""
