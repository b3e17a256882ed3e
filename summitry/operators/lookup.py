"""Height service lookups: batches, request texts, reply alignment and call outcomes.

The service is asked about at most 50 coordinates per request, longitude first.
Its answers come back in request order and echo the coordinates; a call whose
answers do not line up with the request is rejected as a whole, because a
shifted answer would give every peak its neighbour's height.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summitry.functions.coords import COORD, COORD_TYPE, HEIGHT_TYPE
from summitry.functions.once import with_once
from summitry.operators.ordinal import with_ordinal
from summitry.session import ship_with_tasks

MAX_BATCH = 50
REQUEST_PREFIX = "punkt?koordsys=4258&punkter="
# Largest distance, in degrees, between a requested coordinate and its echo.
ECHO_TOLERANCE = Decimal("0.0000005")
# Statuses worth another attempt.
TRANSIENT_STATUSES = [408, 429, 500, 502, 503, 504]
MAX_ATTEMPTS = 5
# Requests under way at any moment, over the whole job.
MAX_IN_FLIGHT = 4
FIRST_WAIT_S = 1.0
ECHO_TYPE = "decimal(20,10)"


def lookup_batches(misses: DataFrame, size: int = MAX_BATCH) -> DataFrame:
    """Number coordinates 0.. in (latitude, longitude) order and cut them into batches of ``size``."""
    if not 1 <= size <= MAX_BATCH:
        raise ValueError(f"Batch size must be between 1 and {MAX_BATCH}, got {size}")
    numbered = with_ordinal(misses.select(*COORD), COORD, "ordinal")
    return numbered.select(
        F.floor(F.col("ordinal") / size).cast("long").alias("batch_no"),
        F.pmod(F.col("ordinal"), F.lit(size)).cast("int").alias("position"),
        *COORD,
    )


def _requests(batches: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per batch: its ``pairs`` in position order and the request text, URL-escaped JSON ``[[lon,lat],...]``."""
    pairs = F.sort_array(F.collect_list(F.struct("position", "longitude", "latitude", *carried)))
    grouped = batches.groupBy("batch_no").agg(pairs.alias("pairs"))
    json = F.concat(F.lit("["), F.array_join(F.transform("pairs", lambda p: F.concat(
        F.lit("["), p["longitude"].cast("string"), F.lit(","), p["latitude"].cast("string"), F.lit("]"))), ","),
        F.lit("]"))
    return grouped.select("batch_no", "pairs", F.concat(F.lit(REQUEST_PREFIX), F.url_encode(json)).alias("request_uri"))


def request_uris(batches: DataFrame) -> DataFrame:
    """One request text per batch, and how many points it asks about."""
    return _requests(batches).select("batch_no", F.size("pairs").cast("int").alias("point_count"), "request_uri")


def _get_ci(m: Column, key: str) -> Column:
    """Value of ``key`` in a JSON object read as a map, matching keys ignoring case."""
    return F.get(F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == key)), 0)


def requested_pairs(uri: Column) -> Column:
    """The (latitude, longitude) pairs a request text asks about, in order."""
    text = F.try_url_decode(F.substring_index(uri, "punkter=", -1))
    pairs = F.from_json(text, "array<array<string>>")
    return F.transform(pairs, lambda p: F.struct(
        F.get(p, 1).try_cast(COORD_TYPE).alias("latitude"),
        F.get(p, 0).try_cast(COORD_TYPE).alias("longitude"),
    ))


def reply_answers(body: Column) -> Column:
    """The ``punkter`` entries of a reply, keys matched ignoring case."""
    top = F.from_json(body, "map<string,string>")
    entries = F.from_json(_get_ci(top, "punkter"), "array<map<string,string>>")
    return F.transform(entries, lambda e: F.struct(
        _get_ci(e, "x").try_cast(ECHO_TYPE).alias("x"),
        _get_ci(e, "y").try_cast(ECHO_TYPE).alias("y"),
        _get_ci(e, "z").try_cast(HEIGHT_TYPE).alias("z"),
        _get_ci(e, "datakilde").alias("datakilde"),
        _get_ci(e, "terreng").alias("terreng"),
    ))


def with_alignment(calls: DataFrame) -> DataFrame:
    """Calls with their requested pairs, answers and the whole-call ``aligned`` verdict."""
    tol = F.lit(ECHO_TOLERANCE)
    df = with_once(calls, {"req": requested_pairs(F.col("request_uri")),
                           "ans": F.coalesce(reply_answers(F.col("body")), F.array())})
    echo_ok = F.forall(F.arrays_zip(F.col("req").alias("r"), F.col("ans").alias("a")), lambda z: (
        (F.abs(F.coalesce(z["a"]["y"], F.lit(Decimal(0))) - z["r"]["latitude"]) <= tol)
        & (F.abs(F.coalesce(z["a"]["x"], F.lit(Decimal(0))) - z["r"]["longitude"]) <= tol)))
    aligned = (
        (F.col("http_status") == 200) & F.col("req").isNotNull() & (F.size("req") > 0)
        & (F.size("ans") == F.size("req")) & F.coalesce(echo_ok, F.lit(False))
    )
    return with_once(df, {"aligned": F.coalesce(aligned, F.lit(False))})


def aligned_replies(calls: DataFrame) -> DataFrame:
    """One row per requested pair of each 200 call: the requested coordinate and the answer there."""
    df = with_alignment(calls.filter(F.col("http_status") == 200))
    return df.select("call_id", "aligned", "ans", F.posexplode("req").alias("point_position", "r")).select(
        "call_id", F.col("point_position").cast("int").alias("point_position"),
        F.col("r.latitude").alias("latitude"), F.col("r.longitude").alias("longitude"),
        F.get("ans", F.col("point_position"))["z"].alias("elevation"),
        F.get("ans", F.col("point_position"))["datakilde"].alias("source_model"),
        F.get("ans", F.col("point_position"))["terreng"].alias("terrain"),
        "aligned",
    )


def dedupe_replies(replies: DataFrame) -> DataFrame:
    """One sample per coordinate from aligned answers; each value is an independent minimum."""
    return replies.filter("aligned").groupBy(*COORD).agg(
        F.min("elevation").alias("elevation"), F.min("source_model").alias("source_model"),
        F.min("terrain").alias("terrain"), F.count(F.lit(1)).alias("answers"),
    )


def call_outcomes(calls: DataFrame) -> DataFrame:
    """Per (run, batch): attempts, transient failures, final status and whether it was answered."""
    v = with_alignment(calls).select("run_id", "batch_no", "attempt", "call_id", "http_status", "aligned")
    final = F.max_by(F.struct("http_status", "aligned"), F.struct("attempt", "call_id"))
    return v.groupBy("run_id", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("http_status").isin(TRANSIENT_STATUSES)).cast("int").alias("transient_failures"),
        final.alias("final"),
    ).select(
        "run_id", "batch_no", "attempts", "transient_failures",
        F.col("final.http_status").cast("smallint").alias("final_status"),
        F.col("final.aligned").alias("answered"), (~F.col("final.aligned")).alias("gave_up"),
    )


def approx_misses(points: DataFrame, cache: DataFrame, exact_below: int = 1000) -> DataFrame:
    """Per run: estimated uncached distinct coordinates, exact when small.

    A HyperLogLog sketch (1% relative standard deviation) avoids the exact
    distinct shuffle; runs whose estimate is near or below ``exact_below`` are
    recounted exactly, which is cheap because they are small.
    """
    runs = points.select("run_id").distinct()
    rows = points.select("run_id", *COORD).join(cache.select(*COORD), COORD, "left_anti")
    est = rows.groupBy("run_id").agg(
        F.approx_count_distinct(F.struct(*COORD), 0.01).alias("est"))
    small = est.filter(F.col("est") < exact_below * 2).select("run_id")
    exact = rows.join(small, "run_id", "left_semi").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("exact"))
    return runs.join(est, "run_id", "left").join(exact, "run_id", "left").select(
        "run_id", F.coalesce("exact", "est", F.lit(0)).cast("long").alias("est_misses"))


ANSWER_DDL = ("latitude decimal(9,6), longitude decimal(9,6), elevation decimal(7,2), source_model string, "
              "terrain string")


def _lower_keys(obj):
    return {str(k).lower(): v for k, v in obj.items()} if isinstance(obj, dict) else None


def _answers_for(pairs: list[dict], body: str | None) -> list[tuple] | None:
    """Answers of one reply, aligned to the pairs asked about, or None when they do not echo the request."""
    import json
    from decimal import Decimal as D
    try:
        top = _lower_keys(json.loads(body, parse_float=D))
    except (TypeError, ValueError):
        return None
    items = (top or {}).get("punkter")
    if not isinstance(items, list) or len(items) != len(pairs):
        return None
    out = []
    for pair, item in zip(pairs, items):
        a = _lower_keys(item) or {}
        lat, lon = pair["latitude"], pair["longitude"]
        y = D(str(a.get("y"))) if a.get("y") is not None else D(0)
        x = D(str(a.get("x"))) if a.get("x") is not None else D(0)
        if abs(y - lat) > ECHO_TOLERANCE or abs(x - lon) > ECHO_TOLERANCE:
            return None
        z = a.get("z")
        out.append((lat, lon, None if z is None else D(str(z)).quantize(D("0.01")), a.get("datakilde"), a.get("terreng")))
    return out


def seconds_to_wait(attempt: int, retry_after: str | None = None) -> float:
    """What ``Retry-After`` says, in seconds or as a date to come; else one second after the first attempt, then doubling."""
    from datetime import datetime, timezone
    from email.utils import parsedate_to_datetime

    text = (retry_after or "").strip()
    if text.isdigit():
        return float(text)
    try:
        until = parsedate_to_datetime(text)
        left = (until.replace(tzinfo=until.tzinfo or timezone.utc) - datetime.now(timezone.utc)).total_seconds()
    except (TypeError, ValueError):
        left = 0.0
    return left if left > 0 else FIRST_WAIT_S * 2 ** (attempt - 1)


def ask_service(batches: DataFrame, call, max_attempts: int = MAX_ATTEMPTS, wait=None,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """Ask the height service once per batch: its answers, and a row with ``failure`` alone for a batch without any.

    ``call(request_uri)`` performs one request and returns (status, body) or (status, body, Retry-After header). It may
    raise ``TimeoutError`` or ``ConnectionError``, which are worth another attempt like the transient statuses. If
    ``carried`` names further columns of ``batches``, ``call`` gets the batch's rows as a second argument.

    At most ``MAX_IN_FLIGHT`` tasks ask, each one request at a time, as the service allows no more at once.
    """
    import time

    import pyarrow as pa

    pause = wait if wait is not None else time.sleep
    schema = pa.schema([("latitude", pa.decimal128(9, 6)), ("longitude", pa.decimal128(9, 6)), ("elevation", pa.decimal128(7, 2)),
                        ("source_model", pa.string()), ("terrain", pa.string()), ("failure", pa.string())])

    def one_batch(uri: str, pairs: list[dict]) -> list[tuple]:
        if len(pairs) > MAX_BATCH:
            raise ValueError(f"A batch holds {len(pairs)} points; at most {MAX_BATCH} are allowed")
        last = None
        for attempt in range(1, max_attempts + 1):
            retry_after = None
            try:
                last, body, *more = call(uri, pairs) if carried else call(uri)
                retry_after = more[0] if more else None
            except (TimeoutError, ConnectionError) as error:
                last = type(error).__name__
            if last == 200:
                answers = _answers_for(pairs, body)
                if answers is not None:
                    return [(*a, None) for a in answers]
                last = "an answer to other points"
                break
            if isinstance(last, int) and last not in TRANSIENT_STATUSES:
                break
            if attempt < max_attempts:
                pause(seconds_to_wait(attempt, retry_after))
        return [(None,) * 5 + (f"The height service gave no usable answer ({last}) for {uri}",)]

    def ask(record_batches):
        for batch in record_batches:
            for uri, pairs in zip(batch["request_uri"].to_pylist(), batch["pairs"].to_pylist()):
                rows = one_batch(uri, pairs)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    requests = _requests(batches, carried).repartition(MAX_IN_FLIGHT, "batch_no")
    return requests.mapInArrow(ask, f"{ANSWER_DDL}, failure string")


def replayed_answers(calls: DataFrame):
    """An answer source that replays recorded calls: aligned answers, one sample per coordinate."""
    deduped = dedupe_replies(aligned_replies(calls)).drop("answers")

    def answer(batches: DataFrame) -> DataFrame:
        return deduped.join(batches.select(*COORD), COORD, "left_semi")

    return answer


def table_answers(heights: DataFrame):
    """An answer source that looks coordinates up in a table; one that the table lacks has no coverage: all null."""
    known = heights.select(*COORD, "elevation", "source_model", "terrain")

    def answer(batches: DataFrame) -> DataFrame:
        return batches.select(*COORD).join(known, COORD, "left")

    return answer


def live_answers(call, max_attempts: int = MAX_ATTEMPTS, wait=None):
    """An answer source that asks the service through ``call`` for every batch."""
    def answer(batches: DataFrame) -> DataFrame:
        return ask_service(batches, call, max_attempts, wait)

    return answer


ship_with_tasks(__name__)
