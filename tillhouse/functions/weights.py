"""Product weights and the delivery classes that follow from them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import NUMBER_PATTERN, INTEGER_PATTERN, bucketize
from tillhouse.functions.text import matches_fully

# Kilograms per unit. A millilitre counts as a gram, and a bare number as kilograms.
KILOGRAMS_PER_UNIT = {"kg": "1", "g": "0.001", "ml": "0.001", "oz": "0.0283"}

# Delivery classes, and the kilograms at which each class after the first begins.
WEIGHT_CLASSES = ("Light", "Mid_Sized", "Heavy", "Truck_Required")
WEIGHT_CLASS_EDGES = (2, 40, 140)

UNIT_PATTERN = "|".join(KILOGRAMS_PER_UNIT)
WEIGHT_PATTERN = (
    rf"(?:{INTEGER_PATTERN} x )?{NUMBER_PATTERN}(?: ?(?:{UNIT_PATTERN}))?(?: \.)?"
)


def parse_weight(text: Column) -> Column:
    """Text such as `1.6kg`, `77g .` or `12 x 100g`, as decimal kilograms.

    The result is cut, never rounded, to 19 places, so it is on the same side of every class edge as the exact
    weight. One decimal cannot hold the whole product, so the first 15 places and the next 24 are multiplied apart.
    """
    text = F.trim(text)
    packs = F.coalesce(
        F.regexp_substr(text, F.lit(r"\A\d+(?= x )")).cast("decimal(9,0)"),
        F.lit(Decimal(1)),
    )
    head = F.regexp_extract(text, r"\A(?:\d+ x )?-?(\d+(?:\.\d{1,15})?)", 1).cast(
        "decimal(24,15)"
    )
    tail = F.concat(
        F.lit("0."), F.regexp_extract(text, r"\.\d{15}(\d{1,24})", 1), F.lit("0")
    ).cast("decimal(24,24)")
    factors = F.create_map(
        *(
            F.lit(item)
            for unit, factor in KILOGRAMS_PER_UNIT.items()
            for item in (unit, Decimal(factor))
        )
    )
    factor = factors[
        F.coalesce(F.regexp_substr(text, F.lit(UNIT_PATTERN)), F.lit("kg"))
    ]
    scale = (packs * factor).cast("decimal(13,4)")
    size = (scale * head).cast("decimal(37,19)") + F.floor(
        scale * tail, F.lit(4)
    ) * F.lit(Decimal("1e-15"))
    return F.when(
        matches_fully(text, WEIGHT_PATTERN),
        F.when(text.contains("-"), -size).otherwise(size),
    )


def weight_class(kilograms: Column) -> Column:
    """The delivery class of a weight; null without one."""
    return bucketize(kilograms, WEIGHT_CLASS_EDGES, WEIGHT_CLASSES)
