"""Parsing request payloads and model responses (CSV lines and JSON documents)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabml.functions.columns import PLAIN_DECIMAL, col_, parse_decimal

# Fields of a churn request line, in payload order.
CHURN_FIELDS = ["tenure", "monthly_charges", "total_charges", "num_services", "contract_code"]
# Fields of a house-price request line, in payload order.
HOUSE_FIELDS = ["sqft", "bedrooms", "bathrooms", "year_built", "garage"]


def is_one_line(c) -> Column:
    return ~col_(c).contains("\n")


def csv_numbers(line, n: int) -> Column:
    """Array of n doubles when the line has exactly n plain-decimal fields, else NULL."""
    parts = F.split(col_(line), ",", -1)
    ok = (F.size(parts) == n) & F.forall(parts, lambda p: F.trim(p).rlike(PLAIN_DECIMAL))
    return F.when(ok, F.transform(parts, lambda p: F.trim(p).cast("double")))


def response_score(endpoint, response) -> Column:
    """The churn score in a one-line response: the number itself, or churn_probability of JSON."""
    r = col_(response)
    json_p = F.get_json_object(r, "$.churn_probability")
    return F.when(F.trim(r).startswith("{"), parse_decimal(json_p)).otherwise(parse_decimal(r))


def json_features(payload, n: int = 5) -> Column:
    """Doubles of ``features`` when the payload is a JSON object whose features is an array of n numbers."""
    p = col_(payload)
    # An array of bare numbers: neither quoted numbers, nor an array given as text, nor text after the object.
    bare = p.rlike(r'"features"\s*:\s*\[[^"\]]*\]') & F.trim(p).endswith("}")
    feats = F.from_json(F.from_json(p, "map<string,string>").getItem("features"), "array<string>")

    def numbers(x: Column) -> Column:
        numeric = F.forall(x, lambda v: v.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"))
        return F.when((F.size(x) == n) & numeric, F.transform(x, lambda v: v.cast("double")))

    # As the element of an array the parsed value has a name, so the payload is parsed once.
    return F.when(bare, F.transform(F.array(feats), numbers)[0])
