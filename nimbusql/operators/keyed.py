"""Bulk operations on a keyed table driven by a request log.

The table has a text key ``id`` and the fields ``name, price, category``.
Requests are rows ``(seq, method, item_id, body, received_at)``; ``seq``
orders them and rows repeating a ``seq`` are one request. Keys compare as
exact text: ``007`` and ``7`` differ, and a leading space matters.

Replaying the log (``apply_requests``) answers every request as of its
position. A few requests only meet the stored rows whose key they name, and a
hot key's history is scanned in chunks of ``seq`` so that it is spread over
many tasks (see ``nimbusql.operators.scan``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbusql.functions.items import (
    DELETED,
    METHODS,
    NOT_FOUND,
    PRICE_TYPE,
    PUT_DONE,
    with_body_checks,
    item_json,
    message_json,
)
from nimbusql.operators.scan import last_value_before
from nimbusql.session import work_dir

ITEM_COLUMNS = ("id", "name", "price", "category")
# Requests per key chunk in the replay scan.
DEFAULT_CHUNK = 1 << 20
# A key is hot if it has more than one in so many requests, so there are fewer hot keys than this.
HOT_SHARE = 1000
# So many requests are few enough to pick out the stored rows that they name before the replay.
FEW_REQUESTS = 200_000
# Stored rows stand before all requests, those of a higher version later.
STORED_SEQ = -(1 << 40)


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per ``seq``, with all columns or with ``seq`` and those named.

    Redelivered copies are identical rows, so a whole-row ``distinct`` (a
    hash aggregate, deduplicated map-side before the shuffle) is enough.
    """
    return (requests.select("seq", *columns) if columns else requests).distinct()


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``error`` (first failing check), ``kind`` and the parsed item fields.

    Checks, first failure wins: ``missing_id`` (null or empty key),
    ``bad_method`` (not exactly GET, POST or DELETE), and for POST only
    ``bad_json``, ``missing_field``, ``bad_number`` (not a number or numeric
    text, or not exact as decimal(18,4)) and ``bad_type``. ``kind`` is
    ``put``, ``get``, ``delete`` or null for rejected requests.
    """
    checked = with_body_checks(requests.select(*requests.columns))
    method = F.col("method")
    error = (
        F.when(F.col("item_id").isNull() | (F.col("item_id") == ""), F.lit("missing_id"))
        .when(method.isNull() | ~method.isin(*METHODS), F.lit("bad_method"))
        .when(method == "POST", F.col("body_error"))
    )
    staged = checked.withColumn("error", error)
    kind = F.when(F.col("error").isNull(), F.when(method == "POST", "put").when(method == "GET", "get").otherwise("delete"))
    is_put = kind == "put"
    return staged.select(
        *requests.columns,
        "error",
        kind.alias("kind"),
        F.when(is_put, F.col("body_name")).alias("name"),
        F.when(is_put, F.col("body_price")).cast(PRICE_TYPE).alias("price"),
        F.when(is_put, F.col("body_category")).alias("category"),
    )


def classify_once(requests: DataFrame, unique: bool = False) -> DataFrame:
    """The distinct requests, classified and kept as a table, since a replay reads them several times.

    ``unique`` says that no ``seq`` comes twice, or that it doesn't matter, which saves looking for copies.
    """
    path = f"{work_dir(requests.sparkSession, 'requests')}/classified"
    classify_requests(requests if unique else distinct_requests(requests)).drop("body").write.parquet(path)
    return requests.sparkSession.read.parquet(path)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Valid POST requests as typed item changes; every body is parsed once."""
    valid = classify_once(requests.filter(F.col("method") == "POST")).filter(F.col("kind") == "put")
    return valid.select("seq", "item_id", "name", "price", "category", "received_at")


def reject_requests(requests: DataFrame) -> DataFrame:
    """Invalid requests with their error code; each answers 500, and every body is parsed once."""
    bad = classify_once(requests).filter(F.col("error").isNotNull())
    return bad.select("seq", "method", "item_id", F.lit(500).alias("status"), "error")


def _outcome(first_hit: Column, hit: int, miss: int) -> Column:
    return F.when(first_hit, F.lit(hit)).otherwise(F.lit(miss))


def put_items(table: DataFrame, puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert or wholly replace rows by key; the highest ``seq`` wins.

    Returns the new table (``updated_at`` is the winning put's
    ``received_at``) and one outcome per put: 201 for the first put of a
    key absent from the table, else 200.
    """
    winners = puts.groupBy("item_id").agg(
        F.max_by(F.struct("name", "price", "category", "received_at"), F.col("seq")).alias("w"),
        F.min("seq").alias("first_seq"),
    )
    joined = table.join(winners, table["id"] == winners["item_id"], "full_outer")
    hit = F.col("item_id").isNotNull()
    new_table = joined.select(
        F.coalesce("id", "item_id").alias("id"),
        *[F.when(hit, F.col(f"w.{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "price", "category")],
        F.when(hit, F.col("w.received_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    firsts = joined.filter(hit).select("item_id", "first_seq", F.col("id").isNull().alias("new_key"))
    outcomes = puts.join(firsts, "item_id").select(
        "seq", "item_id", _outcome((F.col("seq") == F.col("first_seq")) & F.col("new_key"), 201, 200).alias("status")
    )
    return new_table, outcomes


def delete_items(table: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove rows by key; 200 for the first delete of a stored key, else 404."""
    keys = deletes.groupBy("item_id").agg(F.min("seq").alias("first_seq"))
    remaining = table.join(keys, table["id"] == keys["item_id"], "left_anti")
    stored = keys.join(table.select(F.col("id").alias("item_id")), "item_id", "left_semi").withColumn("stored", F.lit(True))
    outcomes = deletes.join(stored, "item_id", "left").select(
        "seq", "item_id",
        _outcome(F.coalesce("stored", F.lit(False)) & (F.col("seq") == F.col("first_seq")), 200, 404).alias("status"),
    )
    return remaining, outcomes


def get_items(table: DataFrame, lookups: DataFrame) -> DataFrame:
    """Answer many key lookups at once: 200 with the item or 404 with nulls."""
    found = table.select(F.col("id").alias("item_id"), "name", "price", "category", F.lit(True).alias("found"))
    return lookups.join(found, "item_id", "left").select(
        "seq", "item_id",
        F.when(F.col("found"), 200).otherwise(404).alias("status"),
        "name", "price", "category",
    )


def write_items(table: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply puts and deletes in ``seq`` order without looking up what is stored.

    Returns the new table and one response per write: 201 for every valid
    POST and 200 for every valid DELETE, whether or not the key existed, and
    500 for rejected ones. So no response needs a join with the table.
    """
    writes = classify_once(requests.filter(F.col("method").isin("POST", "DELETE")))
    is_put, error = F.col("kind") == "put", F.col("error")
    status = F.when(error.isNotNull(), 500).when(is_put, 201).otherwise(200)
    body = F.when(error.isNotNull(), message_json("error", error)).when(is_put, F.lit(json.dumps(PUT_DONE))).otherwise(message_json("message", DELETED))
    changes = writes.filter(error.isNull()).select("seq", "item_id", "kind", "name", "price", "category")
    return _final_table(_versions(table), changes, ["seq"]), writes.select("seq", "method", "item_id", status.alias("status"), body.alias("body"))


def find_corrections(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare a table that took writes as they arrived with what the log says in ``seq`` order.

    One row per written ``id``: its write with the greatest ``seq``, the one
    that arrived last, and the ``correction`` (``put`` with the right fields,
    ``delete``, or null where the table is right). The last write alone decides
    a key's state, so the log is summed up by key and never replayed; copies of
    a request don't change these sums.
    """
    writes = classify_once(requests.filter(F.col("method").isin("POST", "DELETE")), unique=True).filter("kind is not null")
    last = writes.groupBy("item_id").agg(
        F.max("seq").alias("last_seq"), F.max_by("seq", F.struct("received_at", "seq")).alias("last_arrived_seq"), F.max_by(_change(F.col("kind")), "seq").alias("c")
    )
    held = table.select(F.col("id").alias("item_id"), _stored_change().alias("held"))
    put = F.col("c.present") & ~F.col("c").eqNullSafe(F.col("held"))
    delete = ~F.col("c.present") & F.col("held").isNotNull()
    return last.join(held, "item_id", "left").select(
        F.col("item_id").alias("id"), "last_seq", "last_arrived_seq", F.when(put, "put").when(delete, "delete").alias("correction"),
        *(F.when(put, F.col(f"c.{c}")).alias(c) for c in ITEM_COLUMNS[1:]),
    )


def correct_items(table: DataFrame, corrections: DataFrame) -> DataFrame:
    """The table with the corrections of :func:`find_corrections` applied."""
    wrong = corrections.filter("correction is not null")
    return table.select(*ITEM_COLUMNS).join(wrong, "id", "left_anti").unionByName(wrong.filter("correction = 'put'").select(*ITEM_COLUMNS))


@dataclass(frozen=True)
class Replay:
    """Responses to every request and the table after all changes."""

    responses: DataFrame
    snapshot: DataFrame
    changes: DataFrame


def _is_hot(requests: DataFrame, total: int) -> Column:
    """Whether ``item_id`` is one of the few keys with a large share of the ``total`` requests."""
    hot = requests.groupBy("item_id").count().filter(F.col("count") > total / HOT_SHARE).select("item_id").collect()
    return F.col("item_id").isin([r["item_id"] for r in hot])


def _change(kind: Column) -> Column:
    """The state a request leaves: present with fields, or a tombstone."""
    return F.when(
        kind.isin("put", "stored"),
        F.struct(F.lit(True).alias("present"), F.col("name"), F.col("price"), F.col("category")),
    ).when(
        kind == "delete",
        F.struct(
            F.lit(False).alias("present"),
            F.lit(None).cast("string").alias("name"),
            F.lit(None).cast(PRICE_TYPE).alias("price"),
            F.lit(None).cast("string").alias("category"),
        ),
    )


def apply_requests(
    table: DataFrame,
    requests: DataFrame,
    order: tuple[str, ...] = ("seq",),
    chunk: int = DEFAULT_CHUNK,
    classified: bool = False,
    bucket: Column | None = None,
) -> Replay:
    """Replay the request log against the table, in ``order``.

    A valid POST replaces the item (201 when the key was absent just
    before, else 200); GET answers the item or 404; DELETE removes the key
    (200) or answers 404; rejected requests answer 500 and change nothing.
    ``bucket`` cuts each hot key's history into chunks and must not decrease in
    ``order``; stored rows sort first and must get the smallest bucket. The
    default is ``floor(seq / chunk)``. ``table`` may hold several versions of
    a row, told apart by ``version``, each with ``present``, false if it is gone.
    """
    reqs = requests if classified else classify_once(requests)
    valid = reqs.filter(F.col("kind").isNotNull())
    total = valid.count()
    table = _versions(table)
    touched = table.join(F.broadcast(valid.select(F.col("item_id").alias("id"))), "id", "left_semi") if total <= FEW_REQUESTS else table
    passthrough = [c for c in ("method", "received_at") if c not in order]
    events = valid.select("seq", *[c for c in order if c != "seq"], *passthrough, "item_id", "kind", "name", "price", "category")
    stored_rows = touched.select(
        F.col("version").alias("seq"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in order if c != "seq"],
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in passthrough],
        F.col("id").alias("item_id"), F.lit("stored").alias("kind"), _stored_change(F.col("present")),
    )
    history = events.select("*", _change(F.col("kind")).alias("change")).drop("name", "price", "category").unionByName(stored_rows)
    order_cols = list(order)
    if bucket is None:
        bucket = F.floor(F.col("seq") / F.lit(chunk))
    scanned = last_value_before(history, ["item_id"], order_cols, "change", bucket, long=_is_hot(valid, total)).filter(F.col("kind") != "stored")
    present = F.coalesce(F.col("prior.present"), F.lit(False))
    kind = F.col("kind")
    status = (
        F.when(kind == "put", F.when(present, 200).otherwise(201))
        .when(present, 200)
        .otherwise(404)
    )
    body = (
        F.when(kind == "put", F.lit(json.dumps(PUT_DONE)))
        .when((kind == "get") & present, item_json(F.col("item_id"), F.col("prior.name"), F.col("prior.price"), F.col("prior.category")))
        .when(kind == "delete", F.when(present, message_json("message", DELETED)).otherwise(message_json("message", NOT_FOUND)))
        .otherwise(message_json("message", NOT_FOUND))
    )
    answered = scanned.select("seq", "method", "item_id", "received_at", status.alias("status"), body.alias("body"))
    rejected = reqs.filter(F.col("error").isNotNull()).select(
        "seq", "method", "item_id", "received_at", F.lit(500).alias("status"), message_json("error", F.col("error")).alias("body")
    )
    responses = answered.unionByName(rejected)
    changes = valid.filter(kind.isin("put", "delete")).select("seq", *[c for c in order if c != "seq"], "item_id", "kind", "name", "price", "category")
    final = _final_table(table, changes, order_cols)
    return Replay(responses, final, changes)


def last_changes(changes: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each changed key's state after its last change: ``id, name, price, category`` and ``present``, false if deleted."""
    last = changes.groupBy("item_id").agg(F.max_by(_change(F.col("kind")), F.struct(*order)).alias("c"))
    return last.select(F.col("item_id").alias("id"), "c.name", "c.price", "c.category", "c.present")


def _versions(table: DataFrame) -> DataFrame:
    """Stored rows with ``present`` and a ``version`` below every ``seq``."""
    if "version" in table.columns:
        return table.withColumn("version", F.col("version") + F.lit(STORED_SEQ))
    return table.withColumns({"version": F.lit(STORED_SEQ), "present": F.lit(True)})


def _final_table(table: DataFrame, changes: DataFrame, order: list[str]) -> DataFrame:
    """Last change per key (stored rows first); aggregated map-side per key."""
    stored = table.select(
        F.col("id").alias("item_id"),
        F.struct(*[F.col("version").alias(c) if c == "seq" else F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in order]).alias("pos"),
        _stored_change(F.col("present")),
    )
    applied = changes.select("item_id", F.struct(*order).alias("pos"), _change(F.col("kind")).alias("change"))
    last = stored.unionByName(applied).groupBy("item_id").agg(F.max_by("change", F.col("pos")).alias("c"))
    return last.filter(F.col("c.present")).select(
        F.col("item_id").alias("id"), F.col("c.name").alias("name"), F.col("c.price").alias("price"), F.col("c.category").alias("category")
    )


def _stored_change(present: Column | None = None) -> Column:
    return F.struct((F.lit(True) if present is None else present).alias("present"), F.col("name"), F.col("price").cast(PRICE_TYPE).alias("price"), F.col("category")).alias("change")
