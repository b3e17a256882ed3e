"""Name choice: one display name per place across names, languages and spellings.

All of it is array arithmetic on each parsed feature (``transform``, ``filter``,
``array_min`` over ranking structs), so it runs inside the scan with no shuffle.
Ranking structs are compared field by field; the last ranking field is the
document position, so a full tie keeps the first in document order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from summitry.functions.text import is_usable_text, rank_in, split_list
from summitry.sources.gml import field

# Register name statuses, best first.
NAME_STATUS_ORDER = ["hovednavn", "sidenavn", "undernavn", "historisk"]
# Register spelling statuses, best first.
SPELLING_STATUS_ORDER = ["vedtatt", "godkjent", "vedtattNavneledd", "internasjonal", "uvurdert",
                         "foreslått", "historisk"]

LAST = 2147483647


def _int_rank(text: Column) -> Column:
    """An integer read from text for ranking; missing or non-integer ranks last."""
    return F.coalesce(text.try_cast("int").cast("long"), F.lit(LAST).cast("long"))


def names_array() -> Column:
    """The feature's names in document order with their spellings, both numbered from 1."""
    flat = F.flatten(F.transform(F.coalesce(field("app:stedsnavn"), F.array()),
                                 lambda s: F.coalesce(s["app:Stedsnavn"], F.array())))

    def one_name(n, i):
        spellings = F.flatten(F.transform(F.coalesce(n["app:skrivemåte"], F.array()),
                                          lambda s: F.coalesce(s["app:Skrivemåte"], F.array())))
        return F.struct(
            (i + 1).alias("name_position"),
            n["app:navnestatus"].alias("name_status"),
            n["app:språk"].alias("language"),
            n["app:stedsnavnnummer"].alias("name_number"),
            F.transform(spellings, lambda s, j: F.struct(
                (j + 1).alias("spelling_position"),
                s["app:komplettskrivemåte"].alias("spelling"),
                s["app:skrivemåtestatus"].alias("spelling_status"),
                s["app:skrivemåtenummer"].alias("spelling_number"),
            )).alias("spellings"),
        )

    return F.transform(flat, one_name)


def best_spelling(spellings: Column) -> Column:
    """The usable spelling with the lowest (status rank, number), first in document order on a tie."""
    usable = F.filter(spellings, lambda s: is_usable_text(s["spelling"]))
    ranked = F.transform(usable, lambda s: F.struct(
        rank_in(s["spelling_status"], SPELLING_STATUS_ORDER).alias("r_status"),
        _int_rank(s["spelling_number"]).alias("r_number"),
        s["spelling_position"].alias("r_position"),
        s["spelling"].alias("spelling"),
        s["spelling_status"].alias("spelling_status"),
        s["spelling_number"].try_cast("int").alias("spelling_number"),
    ))
    return F.array_min(ranked)


def names_with_best() -> Column:
    """Each name with its best spelling (NULL when it has none)."""
    return F.transform(names_array(), lambda n: F.struct(
        n["name_position"].alias("name_position"),
        n["name_status"].alias("name_status"),
        n["language"].alias("language"),
        n["name_number"].alias("name_number"),
        best_spelling(n["spellings"]).alias("best"),
    ))


def chosen_name() -> Column:
    """The feature's display name: lowest (status rank, language rank, number), then document order.

    The language rank is the position of the name's language in the feature's own
    priority list; names without a usable spelling are skipped. NULL when none is left.
    """
    priority = F.transform(split_list(field("app:språkprioritering"), "-"), lambda s: F.lower(s))
    usable = F.filter(names_with_best(), lambda n: n["best"].isNotNull())
    ranked = F.transform(usable, lambda n: F.struct(
        rank_in(n["name_status"], NAME_STATUS_ORDER).alias("r_status"),
        rank_in(n["language"], priority).alias("r_language"),
        _int_rank(n["name_number"]).alias("r_number"),
        n["name_position"].alias("r_position"),
        n["best"]["spelling"].alias("name"),
        n["language"].alias("language"),
        n["name_status"].alias("name_status"),
        n["best"]["spelling_status"].alias("spelling_status"),
    ))
    return F.array_min(ranked)
