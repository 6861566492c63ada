"""Parsing and formatting of order text lines.

A good order line has exactly five tab-separated fields, read as ASCII:

* origin and destination: one or more of ``A-Z a-z 0-9 _``;
* duration: one or more digits;
* requirements: those characters and commas, possibly empty;
* packages: ``;``-separated groups, each of at least four ``,``-separated
  non-empty numbers (x, y, z, weight; further numbers are ignored).

Every number must fit a signed 64-bit integer.  Anything else (a space, a
carriage return, an accent, a minus sign, a dot, an empty group) makes the
line malformed.  Parsing uses only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a good line; \z anchors at the very end, so a trailing CR fails.
GOOD_LINE_PATTERN = r"^[A-Za-z0-9_]+\t[A-Za-z0-9_]+\t[0-9]+\t[A-Za-z0-9_,]*\t[0-9,;]+\z"
# A good line whose numbers have at most 18 digits each, so they fit without a look at every one.
PLAIN_LINE_PATTERN = (
    r"^[A-Za-z0-9_]++\t[A-Za-z0-9_]++\t[0-9]{1,18}+\t[A-Za-z0-9_,]*+\t"
    r"[0-9]{1,18}+(?:,[0-9]{1,18}+){3,}+(?:;[0-9]{1,18}+(?:,[0-9]{1,18}+){3,}+)*+\z"
)
CODE_PATTERN = r"^[A-Za-z0-9_]+\z"


def _group_ok(nums: Column) -> Column:
    return (F.size(nums) >= 4) & F.forall(
        nums, lambda n: (F.length(n) > 0) & n.try_cast("bigint").isNotNull()
    )


def _package(nums: Column) -> Column:
    return F.struct(
        nums[0].try_cast("bigint").alias("x"),
        nums[1].try_cast("bigint").alias("y"),
        nums[2].try_cast("bigint").alias("z"),
        nums[3].try_cast("bigint").alias("weight"),
    )


def parse_order_line(line="line") -> Column:
    """A struct ``(ok, origin, destination, duration, requirements, packages)``.

    ``ok`` is false for a malformed line; the other fields are then NULL.
    """
    text = F.col(line) if isinstance(line, str) else line
    shaped = F.coalesce(text.rlike(GOOD_LINE_PATTERN), F.lit(False))
    fields = F.split(text, "\t")
    duration = F.get(fields, 2).try_cast("bigint")
    groups = F.transform(F.split(F.get(fields, 4), ";"), lambda group: F.split(group, ","))
    plain = F.coalesce(text.rlike(PLAIN_LINE_PATTERN), F.lit(False))
    ok = plain | (shaped & duration.isNotNull() & F.forall(groups, _group_ok))
    req_text = F.get(fields, 3)
    requirements = F.when(req_text == "", F.array().cast("array<string>")).otherwise(
        F.split(req_text, ",")
    )
    return F.when(
        ok,
        F.struct(
            F.lit(True).alias("ok"),
            F.get(fields, 0).alias("origin"),
            F.get(fields, 1).alias("destination"),
            duration.alias("duration"),
            requirements.alias("requirements"),
            F.transform(groups, _package).alias("packages"),
        ),
    ).otherwise(
        F.struct(
            F.lit(False).alias("ok"),
            F.lit(None).cast("string").alias("origin"),
            F.lit(None).cast("string").alias("destination"),
            F.lit(None).cast("bigint").alias("duration"),
            F.lit(None).cast("array<string>").alias("requirements"),
            F.lit(None)
            .cast("array<struct<x:bigint,y:bigint,z:bigint,weight:bigint>>")
            .alias("packages"),
        )
    )


def format_packages(packages="packages") -> Column:
    """``x,y,z,weight`` per package, joined by ``;``."""
    p = F.col(packages) if isinstance(packages, str) else packages
    return F.array_join(
        F.transform(
            p,
            lambda k: F.concat_ws(
                ",",
                k["x"].cast("string"),
                k["y"].cast("string"),
                k["z"].cast("string"),
                k["weight"].cast("string"),
            ),
        ),
        ";",
    )


def format_order_line() -> Column:
    """The five tab-separated fields of a typed order; NULL requirements give
    an empty field.  Orders that cannot be written are screened by
    :func:`unwritable_reason` first."""
    return F.concat_ws(
        "\t",
        F.col("origin"),
        F.col("destination"),
        F.col("duration").cast("string"),
        F.coalesce(F.array_join(F.col("requirements"), ","), F.lit("")),
        format_packages("packages"),
    )


def unwritable_reason() -> Column:
    """Why a typed order cannot be written as a line, or NULL."""
    any_null_field = F.exists(
        F.col("packages"),
        lambda k: k["x"].isNull() | k["y"].isNull() | k["z"].isNull() | k["weight"].isNull(),
    )
    return (
        F.when(F.col("origin").isNull() | F.col("destination").isNull(), "null_location")
        .when(F.col("duration").isNull(), "null_duration")
        .when(F.coalesce(F.size("packages"), F.lit(0)) == 0, "no_packages")
        .when(any_null_field, "null_package_field")
    )
