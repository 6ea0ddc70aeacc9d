"""From raw trip lines to typed trips: projection, typing, filters, ids, rejects.

The ingest rules, applied to lines of valid files:

* A line is in the landmark box when both drop-off ordinates parse as
  numbers within the inclusive box; other lines drop silently.
* An in-box line whose pickup time does not parse is rejected.
* Otherwise it is kept when its pickup date falls on one of the days.
* A kept line whose vendor, passenger count (integers), distance, pickup
  coordinates (numbers) or either time is missing or does not parse is
  rejected, naming the first failing field; the rest are stored.

All of it is one projection of built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.config import LANDMARK, MONDAY_TO_SATURDAY, USED_FIELDS, Box
from tripscope.functions.geometry import in_box, point
from tripscope.functions.parsing import parse_double, parse_int, parse_timestamp, strip
from tripscope.functions.temporal import hour_of, on_days
from tripscope.schemas import REJECT_RAW_COLUMNS

def project_trips(raw: DataFrame) -> DataFrame:
    """Keep the seven fields the analysis uses, unchanged as text."""
    return raw.select(*USED_FIELDS)


PARSED_PREFIX = "_p_"


def select_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``keep`` holds, in one pass.

    A plain filter on parsed values would be pushed below the projection
    that parses them, so every value would be parsed twice. Emitting each
    row as an array of zero or one struct and exploding it keeps the
    parse, the decision and the projection in one evaluation.
    """
    one = F.array(F.struct(*columns))
    return df.select(F.inline(F.slice(one, 1, F.when(keep, 1).otherwise(0))))


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add the parsed values of the seven used fields as ``_p_<name>`` columns.

    Times are trimmed in one projection and parsed in the next, so each
    trim runs once per value and the generated code stays small; numeric
    casts ignore surrounding white space themselves.
    """
    times = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    trimmed = raw.select("*", *[strip(F.col(c)).alias(f"_s_{c}") for c in times])
    parsed = trimmed.select(
        *raw.columns,
        parse_int(F.col("VendorID")).alias("_p_vendor_id"),
        parse_timestamp(F.col("_s_tpep_pickup_datetime"), stripped=True).alias("_p_pickup_ts"),
        parse_timestamp(F.col("_s_tpep_dropoff_datetime"), stripped=True).alias("_p_dropoff_ts"),
        parse_int(F.col("passenger_count")).alias("_p_passenger_count"),
        parse_double(F.col("trip_distance")).alias("_p_trip_distance"),
        parse_double(F.col("pickup_longitude")).alias("_p_pickup_lon"),
        parse_double(F.col("pickup_latitude")).alias("_p_pickup_lat"),
    )
    return parsed


def parsed_columns() -> dict[str, Column]:
    """The ``_p_`` columns added by :func:`with_parsed`, keyed by stored name, in field order."""
    names = ("vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "pickup_lon", "pickup_lat")
    return {n: F.col(f"{PARSED_PREFIX}{n}") for n in names}


def typed_fields(raw: DataFrame) -> dict[str, Column]:
    """Parsed values of the seven used fields as expressions over ``raw``."""
    return {
        "vendor_id": parse_int(raw["VendorID"]),
        "pickup_ts": parse_timestamp(raw["tpep_pickup_datetime"]),
        "dropoff_ts": parse_timestamp(raw["tpep_dropoff_datetime"]),
        "passenger_count": parse_int(raw["passenger_count"]),
        "trip_distance": parse_double(raw["trip_distance"]),
        "pickup_lon": parse_double(raw["pickup_longitude"]),
        "pickup_lat": parse_double(raw["pickup_latitude"]),
    }


def first_failing_field(parsed: dict[str, Column]) -> Column:
    """Name of the first of the seven used fields that is missing or unparsable, else null."""
    order = list(zip(USED_FIELDS, parsed.values()))
    expr = None
    for name, value in order:
        expr = F.when(value.isNull(), F.lit(name)) if expr is None else expr.when(value.isNull(), F.lit(name))
    return expr


def type_trips(raw: DataFrame, *, keep: Iterable[str] = ()) -> DataFrame:
    """Typed records of every line whose seven used fields all parse; other lines are left out.

    ``keep`` names extra input columns to carry along (such as ``file_id``).
    """
    parsed = with_parsed(raw)
    p = parsed_columns()
    return select_where(
        parsed,
        first_failing_field(p).isNull(),
        [
            *[F.col(k) for k in keep],
            p["vendor_id"].alias("vendor_id"),
            p["pickup_ts"].alias("pickup_ts"),
            p["dropoff_ts"].alias("dropoff_ts"),
            p["passenger_count"].alias("passenger_count"),
            p["trip_distance"].alias("trip_distance"),
            hour_of(p["dropoff_ts"]).alias("dropoff_hour"),
            point(p["pickup_lon"], p["pickup_lat"]).alias("pickup_location"),
        ],
    )


def dropoff_in_box(raw: DataFrame, box: Box = LANDMARK) -> Column:
    """Whether the line's drop-off lies in the inclusive box; unparsable ordinates are outside."""
    return in_box(parse_double(raw["dropoff_longitude"]), parse_double(raw["dropoff_latitude"]), box)


def landmark_box_filter(raw: DataFrame, box: Box = LANDMARK) -> DataFrame:
    """Lines whose drop-off lies within the box around the landmark."""
    return raw.where(dropoff_in_box(raw, box))


def pickup_day_filter(raw: DataFrame, days: Iterable[int] = MONDAY_TO_SATURDAY) -> DataFrame:
    """Lines whose pickup time parses and whose pickup date falls on one of ``days``."""
    return raw.where(F.coalesce(on_days(parse_timestamp(raw["tpep_pickup_datetime"]), days), F.lit(False)))


def with_trip_ids(lines: DataFrame, *, per_file: bool = True, batch: str = "") -> DataFrame:
    """The used fields and ``file_id`` of every line, with a unique ``trip_id`` that depends on content alone.

    The id is a digest of the line's used fields and the number of the copy,
    where lines are equal; so equal lines stay apart, and the same lines get
    the same ids wherever and in whatever order they are stored. Copies are
    counted within a file, whose ``file_id`` then leads the id, or over all
    files. Counting them is one partial aggregation and a shuffle. ``batch``
    leads the ids of lines that are numbered apart from others of their file.
    """
    fields = [F.col(c) for c in REJECT_RAW_COLUMNS]
    counted = lines.groupBy("file_id", *REJECT_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_digest", F.substring(F.sha2(F.to_json(F.array(*fields)), 256), 1, 32))
    before = F.lit(0)
    if not per_file:  # one row for each file that has the line
        earlier = Window.partitionBy("_digest").orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    numbered = counted.withColumn("_before", before).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    parts = [F.lit(batch)] if batch else []
    parts += [F.col("file_id").cast("string")] if per_file else []
    trip_id = F.concat_ws("-", *parts, F.col("_digest"), (F.col("_before") + F.col("_copy")).cast("string"))
    return numbered.select("file_id", *fields, trip_id.alias("trip_id"))


def classify_lines(
    lines: DataFrame,
    box: Box = LANDMARK,
    days: Iterable[int] = MONDAY_TO_SATURDAY,
) -> DataFrame:
    """Apply the ingest rules to lines of valid files.

    Returns one row per in-box line that is stored or rejected, with
    ``outcome`` ('kept' or 'rejected'); in-box lines picked up on other
    days are left out. Kept rows carry the typed trip columns and
    ``file_id``; rejected rows carry ``file_id``, ``reason`` and the raw
    fields of the quarantine table. Columns that do not apply are null, so
    both kinds fit one write. Lines without ids (:func:`with_trip_ids`), as
    in running counts, give trips without ids.
    """
    days = tuple(days)
    trip_id = F.col("trip_id") if "trip_id" in lines.columns else F.lit(None).cast("string")
    in_box_lines = with_parsed(lines.where(dropoff_in_box(lines, box)))
    p = parsed_columns()
    reason = first_failing_field(p)
    on_day = on_days(p["pickup_ts"], days)
    outcome = (
        F.when(p["pickup_ts"].isNull(), F.lit("rejected"))
        .when(on_day & reason.isNull(), F.lit("kept"))
        .when(on_day, F.lit("rejected"))
    )
    flagged = in_box_lines.select("*", reason.alias("reason"), outcome.alias("outcome"))
    kept = F.col("outcome") == "kept"

    def only_kept(c: Column) -> Column:
        return F.when(kept, c)

    def only_rejected(c: Column) -> Column:
        return F.when(~kept, c)

    return select_where(
        flagged,
        F.col("outcome").isNotNull(),
        [
            only_kept(trip_id).alias("trip_id"),
            only_kept(p["vendor_id"]).alias("vendor_id"),
            only_kept(p["pickup_ts"]).alias("pickup_ts"),
            only_kept(p["dropoff_ts"]).alias("dropoff_ts"),
            only_kept(p["passenger_count"]).alias("passenger_count"),
            only_kept(p["trip_distance"]).alias("trip_distance"),
            only_kept(hour_of(p["dropoff_ts"])).alias("dropoff_hour"),
            only_kept(point(p["pickup_lon"], p["pickup_lat"])).alias("pickup_location"),
            F.col("file_id"),
            only_rejected(F.col("reason")).alias("reason"),
            *[only_rejected(F.col(c)).alias(f"raw_{c}") for c in REJECT_RAW_COLUMNS],
            F.col("outcome"),
        ],
    )


def strict_numeric_values(
    lines: DataFrame, box: Box = LANDMARK, days: Iterable[int] = MONDAY_TO_SATURDAY
) -> DataFrame:
    """Numeric fields of the lines ingest keeps; fails the query on any missing or malformed value.

    ``lines`` are lines of valid files; only those in the box and picked up
    on ``days`` are converted. The check is part of the filter condition,
    which every action evaluates (a projection would be pruned away by a
    count), and it raises only for lines that pass the box and day tests,
    whatever order the optimizer gives the conditions.
    """
    p = typed_fields(lines)
    in_box = F.coalesce(dropoff_in_box(lines, box), F.lit(False))
    kept = in_box & F.coalesce(on_days(p["pickup_ts"], tuple(days)), F.lit(False))
    checks = [
        ("VendorID", p["vendor_id"]),
        ("passenger_count", p["passenger_count"]),
        ("trip_distance", p["trip_distance"]),
        ("pickup_longitude", p["pickup_lon"]),
        ("pickup_latitude", p["pickup_lat"]),
    ]
    failure = F.when(~kept, F.lit(False))
    for raw_name, value in checks:
        message = F.concat(F.lit(f"malformed {raw_name}: "), F.coalesce(lines[raw_name], F.lit("<null>")))
        failure = failure.when(value.isNull(), F.raise_error(message).cast("boolean"))
    checked = lines.where(failure.otherwise(F.lit(True)))
    return checked.select(
        p["vendor_id"].alias("vendor_id"),
        p["passenger_count"].alias("passenger_count"),
        p["trip_distance"].alias("trip_distance"),
        p["pickup_lon"].alias("pickup_lon"),
        p["pickup_lat"].alias("pickup_lat"),
    )
