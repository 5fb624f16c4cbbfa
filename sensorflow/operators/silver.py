"""Silver: type each Bronze event by its event type's specs and validate it.

Specs are rows of a ``validation_rules`` table (contract, JSON-Schema-like
and quality-rule checks alike). They are loaded once when the job starts and
compiled into one ``violations`` array expression, so a whole table is
validated in a single pass with no Python per row. A row is clean when its
array is empty; otherwise it goes to the Silver dead-letter table with the
names of every check it fails, sorted by code point.

Check semantics (a JSON null counts as an absent key):

- ``not_null``, ``required``: the field is present.
- ``type``: a present value has the JSON type (``number`` for double/number;
  integers count; strings never count as numbers).
- ``min_length``: a string value has at least that many characters.
- ``minimum`` / ``maximum``: a number value is within the inclusive bound.
- ``between``: the value is a number within inclusive bounds; a missing or
  non-number value fails unless ``allow_null``.
- ``closed``: every top-level key is a field named by some rule of the type.
- ``timestamp``: the value is valid ``yyyy-MM-dd HH:mm:ss`` text.
- ``optional``: never fails.

Every row whose event time could not be read also fails, as ``event_time_invalid``.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.times import is_valid_utc_text

EVENT_TIME_INVALID = "event_time_invalid"

SUPPORTED_CHECKS = frozenset({
    "not_null", "required", "type", "min_length", "minimum", "maximum",
    "between", "closed", "timestamp", "optional",
})

# Typed Silver columns: measures are JSON numbers read as doubles, texts are strings.
MEASURE_FIELDS = ["temperature_f", "humidity_pct", "battery_pct"]
TEXT_FIELDS = ["firmware_version", "sensor", "serial_number"]

# So many checks are compiled into one step.
CHECKS_PER_STEP = 20

SILVER_COLUMNS = [
    "msg_id", "tenant_id", "site_id", "source_id", "event_type", "event_id",
    "device_id", "event_time_utc", "ingest_time_utc", "ingest_date",
    *MEASURE_FIELDS, *TEXT_FIELDS,
]

QUARANTINE_COLUMNS = [
    "msg_id", "tenant_id", "event_type", "event_id", "device_id", "ingest_date",
    "payload", "violations",
]


@dataclass(frozen=True)
class Rule:
    rule_id: int
    event_type: str
    spec: str
    rule_name: str
    field: str | None
    check: str
    field_type: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    allow_null: bool | None = None
    min_length: int | None = None


@dataclass
class RuleSet:
    """All checks per event type, validated for support before any data is read."""

    rules: list[Rule] = dc_field(default_factory=list)

    def __post_init__(self):
        unsupported = sorted({r.check for r in self.rules} - SUPPORTED_CHECKS)
        if unsupported:
            raise ValueError(f"unsupported validation checks: {unsupported}")

    @classmethod
    def from_table(cls, rules_df: DataFrame, event_types: list[str] | None = None) -> "RuleSet":
        """Load the rules table (a small config table) into a rule set."""
        rows = rules_df.collect()
        rules = [Rule(**{k: r[k] for k in Rule.__dataclass_fields__}) for r in rows]
        if event_types is not None:
            wanted = set(event_types)
            rules = [r for r in rules if r.event_type in wanted]
        return cls(sorted(rules, key=lambda r: r.rule_id))

    def replace(self, rule_name: str, **changes) -> "RuleSet":
        """A copy with one rule's parameters changed, e.g. after a rule fix."""
        out = []
        for r in self.rules:
            if r.rule_name == rule_name:
                r = Rule(**{**r.__dict__, **changes})
            out.append(r)
        return RuleSet(out)

    def event_types(self) -> list[str]:
        return sorted({r.event_type for r in self.rules})

    def for_type(self, event_type: str) -> list[Rule]:
        return [r for r in self.rules if r.event_type == event_type]

    def declared_fields(self, event_type: str) -> list[str]:
        return sorted({r.field for r in self.for_type(event_type) if r.field})


class Facts:
    """Per-field columns computed once per row: the field's JSON type, and its value as a number or text.

    ``numbers`` and ``texts`` are the fields whose values were asked for; only those have to be converted.
    """

    def __init__(self, fields: list[str]):
        self.index = {f: i for i, f in enumerate(fields)}
        self.numbers: set[str] = set()
        self.texts: set[str] = set()

    def type(self, name: str) -> Column:
        return F.col(f"_t{self.index[name]}")

    def present(self, name: str) -> Column:
        return F.coalesce(self.type(name) != "null", F.lit(False))

    def is_(self, name: str, json_type: str) -> Column:
        return F.coalesce(self.type(name) == json_type, F.lit(False))

    def number(self, name: str) -> Column:
        self.numbers.add(name)
        return F.col(f"_n{self.index[name]}")

    def text(self, name: str) -> Column:
        self.texts.add(name)
        return F.col(f"_x{self.index[name]}")


_TYPE_NAMES = {
    "double": "number", "number": "number", "float": "number", "integer": "number",
    "long": "number", "int": "number", "string": "string", "boolean": "boolean",
    "object": "object", "array": "array",
}


def _failure(rule: Rule, facts: Facts, n_keys: Column, declared: list[str]) -> Column | None:
    """Boolean column true when ``rule`` fails for the row."""
    check = rule.check
    if check == "optional":
        return None
    if check == "closed":
        # Keys are distinct, so there is another one if there are more than the declared ones present.
        known = sum((facts.type(f).isNotNull().cast("int") for f in declared), F.lit(0))
        return n_keys > known
    name = rule.field
    if name is None:
        return None  # a field check that names no field has nothing to test
    if check in ("not_null", "required"):
        return ~facts.present(name)
    if check == "type":
        wanted = _TYPE_NAMES.get((rule.field_type or "").lower())
        if wanted is None:
            raise ValueError(f"unsupported field type {rule.field_type!r} in {rule.rule_name}")
        return facts.present(name) & ~facts.is_(name, wanted)
    if check == "min_length":
        if rule.min_length is None:
            return None
        return facts.is_(name, "string") & (F.char_length(facts.text(name)) < F.lit(rule.min_length))
    number = facts.number(name)
    if check == "minimum":
        if rule.min_value is None:
            return None
        return facts.is_(name, "number") & (number < F.lit(rule.min_value))
    if check == "maximum":
        if rule.max_value is None:
            return None
        return facts.is_(name, "number") & (number > F.lit(rule.max_value))
    if check == "between":
        inside = F.lit(True)
        if rule.min_value is not None:
            inside = inside & (number >= F.lit(rule.min_value))
        if rule.max_value is not None:
            inside = inside & (number <= F.lit(rule.max_value))
        return F.when(facts.is_(name, "number"), ~inside).otherwise(F.lit(not rule.allow_null))
    if check == "timestamp":
        return ~(facts.is_(name, "string") & is_valid_utc_text(facts.text(name)))
    raise ValueError(f"unsupported validation check {check!r}")


def failed_checks(rules: RuleSet, facts: Facts, event_type: Column, n_keys: Column,
                  event_time: Column) -> dict[str, Column]:
    """For every check by name, in sorted order, whether a row fails it; with ``event_time_invalid``."""
    failed = {EVENT_TIME_INVALID: event_time.isNull()}
    for et in rules.event_types():
        declared = rules.declared_fields(et)
        for rule in rules.for_type(et):
            failure = _failure(rule, facts, n_keys, declared)
            if failure is not None:
                failure = F.coalesce((event_type == et) & failure, F.lit(False))
                failed[rule.rule_name] = failed[rule.rule_name] | failure if rule.rule_name in failed else failure
    return dict(sorted(failed.items()))


def violations(failed: dict[str, Column]) -> Column:
    """The names of the checks that a row fails, in the order of ``failed``; most rows have none."""
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in failed.items()])
    return (F.when(reduce(or_, failed.values()), F.array_except(names, F.array(F.lit(None).cast("string"))))
            .otherwise(F.array().cast("array<string>")))


def typed_columns(rules: RuleSet, facts: Facts, event_type: Column) -> dict[str, Column]:
    """Standardised measure and text columns.

    A column is filled for an event type only when that type's rules name the
    field, so v2-only fields stay null for v1 rows even if a v1 payload
    carries them.
    """
    out = {}
    for name in MEASURE_FIELDS + TEXT_FIELDS:
        types = [et for et in rules.event_types() if name in rules.declared_fields(et)]
        typed = facts.number(name) if name in MEASURE_FIELDS else facts.text(name)
        col = F.when(event_type.isin(types), typed) if types else F.lit(None)
        out[name] = col.cast("double" if name in MEASURE_FIELDS else "string")
    return out


def validate(bronze: DataFrame, rules: RuleSet) -> DataFrame:
    """Bronze rows with their typed Silver columns and ``violations`` array.

    The payload is parsed once per row; each field named by a rule is then
    extracted and typed once, and every check reads those columns. The steps are
    small because the JVM only interprets generated methods above 8,000 bytes.
    """
    fields = sorted({r.field for r in rules.rules if r.field} | set(MEASURE_FIELDS + TEXT_FIELDS))
    facts = Facts(fields)
    keep = list(bronze.columns)
    failed = failed_checks(rules, facts, F.col("event_type"), F.col("_n_keys"), F.col("event_time_utc"))
    computed = typed_columns(rules, facts, F.col("event_type"))

    step = J.with_entries(bronze, keep, "payload")
    value = {i: F.col("_entries").getItem(f) for f, i in facts.index.items()}
    step = J.evaluate_once(step, keep + ["_entries"], {f"_s{i}": J.variant_type(v) for i, v in value.items()})
    step = J.evaluate_once(step, keep + ["_entries"], {f"_t{i}": J.json_type_name(F.col(f"_s{i}")) for i in value})
    typed = {"_n_keys": F.size("_entries")}
    for i in sorted(facts.index[f] for f in facts.numbers):
        typed[f"_n{i}"] = F.when(F.col(f"_t{i}") == "number", value[i].try_cast("double"))
    for i in sorted(facts.index[f] for f in facts.texts):
        typed[f"_x{i}"] = F.when(F.col(f"_t{i}") == "string", J.as_text(value[i]))
    step = J.evaluate_once(step, keep + [f"_t{i}" for i in value], typed)

    flags = {name: f"_f{i}" for i, name in enumerate(failed)}
    for start in range(0, len(failed), CHECKS_PER_STEP):
        names = list(failed)[start:start + CHECKS_PER_STEP]
        step = J.evaluate_once(step, step.columns, {flags[name]: failed[name] for name in names})
    computed["violations"] = violations({name: F.col(flag) for name, flag in flags.items()})
    return J.evaluate_once(step, keep, computed)


def clean(validated: DataFrame) -> DataFrame:
    """The unified Silver table: rows with no violation, v1 and v2 in one schema."""
    return validated.where(F.size("violations") == 0).select(*SILVER_COLUMNS)


def quarantined(validated: DataFrame) -> DataFrame:
    """The Silver dead-letter table: rows with at least one violation."""
    return validated.where(F.size("violations") > 0).select(*QUARANTINE_COLUMNS)


def select_event_types(df: DataFrame, allowed: list[str], only: str | None = None) -> DataFrame:
    """Keep the allowed event types, or one chosen type (Silver's debugging option)."""
    if only is not None:
        if only not in allowed:
            raise ValueError(f"event type {only!r} is not allowed for any tenant")
        return df.where(F.col("event_type") == only)
    return df.where(F.col("event_type").isin(allowed))


def enrich(df: DataFrame, derived: dict[str, dict[str, Column]]) -> DataFrame:
    """Add caller-defined derived columns per event type; an empty map changes nothing.

    ``derived`` maps an event type to {new column: expression}. A column is
    null for rows of types that do not define it.
    """
    names: list[str] = []
    for cols in derived.values():
        names += [n for n in cols if n not in names]
    out = df
    for name in names:
        expr = None
        for et, cols in derived.items():
            if name in cols:
                branch = F.col("event_type") == et
                expr = F.when(branch, cols[name]) if expr is None else expr.when(branch, cols[name])
        out = out.withColumn(name, expr)
    return out
