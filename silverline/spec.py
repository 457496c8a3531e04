"""What a clean trip is: required columns, cleaning rules, period slack and code tables.

A :class:`RefineSpec` is a frozen description of the refinement. Every operator takes
one, so another feed (green cabs, for-hire vehicles) only needs another spec. ``TRIPS``
is the preset for yellow-cab trip records.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text names of payment_type codes (taxi trip record data dictionary); others are "Unknown".
PAYMENT_TYPE_LABELS = {
    0: "Flex Fare trip",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    6: "Voided trip",
}

# Text names of RatecodeID codes; others, 99 included, are "Null / unknown".
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Text names of VendorID codes; others are "Unknown".
VENDOR_LABELS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}


@dataclass(frozen=True)
class CodeTable:
    """Maps the integer codes of one column to text labels, with a default for the rest."""

    code_column: str
    label_column: str
    labels: tuple[tuple[int, str], ...]
    default: str

    @property
    def known_codes(self) -> tuple[int, ...]:
        return tuple(code for code, _ in self.labels)


@dataclass(frozen=True)
class Rule:
    """A named cleaning rule: a SQL boolean expression a clean row must satisfy."""

    name: str
    sql: str


PAYMENT_TYPE = CodeTable("payment_type", "payment_type_label", tuple(PAYMENT_TYPE_LABELS.items()), "Unknown")
RATE_CODE = CodeTable("RatecodeID", "rate_code_label", tuple(RATE_CODE_LABELS.items()), "Null / unknown")
VENDOR = CodeTable("VendorID", "VendorID_label", tuple(VENDOR_LABELS.items()), "Unknown")


@dataclass(frozen=True)
class RefineSpec:
    """Parameters of the raw-to-clean refinement.

    * ``timestamp``: the column whose date must fall inside the row's period.
    * ``slack_days``: days of tolerance before the period's first and after its last day.
    * ``year``/``month``: string partition columns naming the period of the landed file.
    * ``required``: columns that must be neither NULL nor NaN in a clean row.
    * ``rules``: SQL predicates a clean row must pass, all of them.
    * ``code_tables``: code columns decoded into labels, then dropped, in this order.
    """

    timestamp: str = "tpep_dropoff_datetime"
    slack_days: int = 2
    year: str = "year"
    month: str = "month"
    required: tuple[str, ...] = (
        "VendorID",
        "tpep_pickup_datetime",
        "trip_distance",
        "tpep_dropoff_datetime",
        "total_amount",
        "PULocationID",
        "DOLocationID",
    )
    # Spark orders NaN above every number, so a positive-distance test must exclude it.
    rules: tuple[Rule, ...] = (
        Rule("positive_distance", "trip_distance > 0 AND NOT isnan(trip_distance)"),
        Rule("dropoff_after_pickup", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    )
    code_tables: tuple[CodeTable, ...] = field(default=(PAYMENT_TYPE, RATE_CODE, VENDOR))

    @property
    def partition_by(self) -> tuple[str, str]:
        return (self.year, self.month)

    @property
    def code_columns(self) -> tuple[str, ...]:
        return tuple(t.code_column for t in self.code_tables)

    @property
    def label_columns(self) -> tuple[str, ...]:
        return tuple(t.label_column for t in self.code_tables)


TRIPS = RefineSpec()

# Outcomes a raw row can take, in the order they are tested.
UNROUTED = "unrouted"
QUARANTINED = "quarantined"
INCOMPLETE = "incomplete"
RULE_FAILED = "rule_failed"
CLEAN = "clean"
OUTCOMES = (UNROUTED, QUARANTINED, INCOMPLETE, RULE_FAILED, CLEAN)
