"""Pure-Python, row-by-row reference implementations of document decoding and rule matching."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable
from datetime import datetime, timezone
from decimal import Decimal

from runsift.schema import LOG_SCHEMA, FieldKind

Predicate = Callable[[dict], bool]

_RANGE_OPERATORS = {
    **{"from": operator.ge, "to": operator.le},
    **{"gte": operator.ge, "lte": operator.le, "gt": operator.gt, "lt": operator.lt},
}


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def parse_strict_json(raw: bytes | str | None) -> dict:
    def reject_duplicate_keys(pairs: list) -> dict:
        _require(len(dict(pairs)) == len(pairs))
        return dict(pairs)

    _require(raw is not None)
    document = json.loads(
        raw.decode() if isinstance(raw, bytes) else raw,
        object_pairs_hook=reject_duplicate_keys,
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=lambda _: _require(False),
    )
    _require(isinstance(document, dict))
    return document


def convert_value(field_kind: FieldKind, value: object) -> object:
    if value is None or (field_kind is FieldKind.INTEGER and value == ""):
        return None
    _require(isinstance(value, str | bool))
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if field_kind is FieldKind.KEYWORD:
        return text
    if field_kind is FieldKind.INTEGER:
        _require(re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII))
        _require(-(2**31) - 1 < Decimal(text) < 2**31)
        return int(Decimal(text))
    fraction_pattern = r"\.\d{3}" if field_kind is FieldKind.MILLIS else ""
    _require(
        re.fullmatch(
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d" + fraction_pattern,
            text,
            re.ASCII,
        )
    )
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def decode(raw: bytes | None) -> dict:
    null_values = dict.fromkeys(LOG_SCHEMA.columns)
    try:
        document = parse_strict_json(raw)
    except ValueError:
        return {"verdict": "malformed", "bad_fields": None, **null_values}
    values, bad_fields = {}, []
    for field in LOG_SCHEMA:
        try:
            values[field.column] = convert_value(field.kind, document.get(field.name))
        except ValueError:
            bad_fields.append(field.name)
    if bad_fields:
        return {
            "verdict": "ill_typed",
            "bad_fields": ",".join(sorted(bad_fields)),
            **null_values,
        }
    return {"verdict": "accepted", "bad_fields": None, **values}


def compile_predicate(query: str | None, extended: bool) -> Predicate | None:
    """Compile a rule query into a log predicate, or return None if the query is invalid."""
    try:
        return _compile_clause(parse_strict_json(query), extended, may_nest=True)
    except ValueError:
        return None


def matches(
    logs: list[dict], rules: list[dict], extended: bool = False
) -> dict[int, set[int]]:
    """Return the IDs of the matching logs for each valid rule."""
    predicates = {
        rule["rule_id"]: compile_predicate(rule["rule_query"], extended)
        for rule in rules
    }
    return {
        rule_id: {log["log_id"] for log in logs if predicate(log)}
        for rule_id, predicate in predicates.items()
        if predicate
    }


def _compile_clause(clause: object, extended: bool, may_nest: bool) -> Predicate:
    clause_type, body = _get_single_entry(clause)
    _require(isinstance(body, dict))
    if clause_type == "match_all" and not body:
        return lambda log: True
    if clause_type == "bool" and may_nest:
        return _compile_bool_clause(body, extended)
    field_name, argument = _get_single_entry(body)
    if clause_type == "exists":
        _require(field_name == "field")
        field_name = argument
    field = LOG_SCHEMA.get(field_name)
    _require(field and (extended or clause_type in ("terms", "range")))
    value_predicate = _compile_value_predicate(
        clause_type, field.kind, argument, extended
    )
    return lambda log: log[field.column] is not None and value_predicate(
        log[field.column]
    )


def _compile_bool_clause(body: dict, extended: bool) -> Predicate:
    _require(
        set(body) <= {"must", "must_not", *(["filter", "should"] if extended else [])}
    )
    _require(all(isinstance(clauses, list) for clauses in body.values()))
    must, filters, should, must_not = (
        [
            _compile_clause(clause, extended, may_nest=extended)
            for clause in body.get(key, [])
        ]
        for key in ("must", "filter", "should", "must_not")
    )
    required = must + filters
    return lambda log: (
        all(predicate(log) for predicate in required)
        and not any(predicate(log) for predicate in must_not)
        and (
            bool(required) or not should or any(predicate(log) for predicate in should)
        )
    )


def _compile_value_predicate(
    clause_type: str, field_kind: FieldKind, argument: object, extended: bool
) -> Callable:
    def parse_operand(value: object) -> object:
        converted = convert_value(field_kind, value)
        _require(converted is not None)
        return converted

    if clause_type == "exists":
        return lambda value: True
    if clause_type in ("term", "terms"):
        terms = [argument] if clause_type == "term" else argument
        _require(isinstance(terms, list))
        return set(map(parse_operand, terms)).__contains__
    if clause_type == "range":
        _require(isinstance(argument, dict))
        _require(
            set(argument) <= (set(_RANGE_OPERATORS) if extended else {"from", "to"})
        )
        bounds = [
            (_RANGE_OPERATORS[key], parse_operand(v))
            for key, v in argument.items()
            if v is not None
        ]
        return lambda value: all(compare(value, bound) for compare, bound in bounds)
    _require(
        clause_type in ("prefix", "wildcard")
        and field_kind is FieldKind.KEYWORD
        and type(argument) is str
    )
    if clause_type == "prefix":
        return lambda value: value.startswith(argument)
    pattern = "".join(
        {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in argument
    )
    return re.compile(pattern, re.DOTALL).fullmatch


def _get_single_entry(value: object) -> tuple[str, object]:
    _require(isinstance(value, dict) and len(value) == 1)
    return next(iter(value.items()))


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("not acceptable")
