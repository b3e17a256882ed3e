"""GML extract members: one row per ``gml:featureMember`` of a register extract.

A ``gml_member`` table holds an extract file split into rows: position 0 is the
XML declaration with the ``gml:FeatureCollection`` start tag, the last position
the closing tag, and every other row one ``<gml:featureMember><app:Sted>``.
Rows are parsed in parallel with Spark's ``from_xml`` against an explicit schema
(so nothing is inferred), keeping text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summitry.functions.once import with_once

S = T.StringType()

STED = "app:Sted"
CORRUPT = "_corrupt_record"


def _point_type() -> T.StructType:
    return T.StructType([T.StructField("_srsName", S), T.StructField("gml:pos", S)])


def _points_field(name: str) -> T.StructField:
    return T.StructField(name, T.ArrayType(T.StructType([
        T.StructField("_srsName", S),
        T.StructField("gml:Point", T.ArrayType(_point_type())),
    ])))


def _multipoint_field() -> T.StructField:
    member = T.StructType([T.StructField("_srsName", S), T.StructField("gml:Point", T.ArrayType(_point_type()))])
    # Points stand one by one in pointMember, or together in pointMembers.
    mp = T.StructType([T.StructField("_srsName", S), T.StructField("gml:pointMember", T.ArrayType(member)),
                       T.StructField("gml:pointMembers", T.ArrayType(member))])
    return T.StructField("app:multipunkt", T.ArrayType(T.StructType([
        T.StructField("_srsName", S), T.StructField("gml:MultiPoint", T.ArrayType(mp))])))


SPELLING_TYPE = T.StructType([
    T.StructField("app:komplettskrivemåte", S),
    T.StructField("app:skrivemåtestatus", S),
    T.StructField("app:skrivemåtenummer", S),
])
NAME_TYPE = T.StructType([
    T.StructField("app:navnestatus", S),
    T.StructField("app:språk", S),
    T.StructField("app:stedsnavnnummer", S),
    T.StructField("app:skrivemåte", T.ArrayType(T.StructType([
        T.StructField("app:Skrivemåte", T.ArrayType(SPELLING_TYPE))]))),
])
KOMMUNE_TYPE = T.StructType([
    T.StructField("app:kommunenummer", S),
    T.StructField("app:kommunenavn", S),
    T.StructField("app:fylkesnummer", S),
    T.StructField("app:fylkesnavn", S),
])

FULL_FEATURE = T.StructType([
    T.StructField("app:stedsnummer", S),
    T.StructField("app:navneobjekttype", S),
    T.StructField("app:navneobjektgruppe", S),
    T.StructField("app:oppdateringsdato", S),
    T.StructField("app:datauttaksdato", S),
    T.StructField("app:språkprioritering", S),
    _points_field("app:posisjon"),
    _multipoint_field(),
    T.StructField("app:stedsnavn", T.ArrayType(T.StructType([
        T.StructField("app:Stedsnavn", T.ArrayType(NAME_TYPE))]))),
    T.StructField("app:kommune", T.ArrayType(T.StructType([
        T.StructField("app:Kommune", T.ArrayType(KOMMUNE_TYPE))]))),
])

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


def feature_schema(*fields: str) -> T.StructType:
    """The member schema restricted to ``fields`` of ``app:Sted`` (all when none given)."""
    sted = FULL_FEATURE if not fields else T.StructType([f for f in FULL_FEATURE.fields if f.name in fields])
    return T.StructType([T.StructField(STED, sted), T.StructField(CORRUPT, S)])


def is_trailer(xml: Column) -> Column:
    """The closing tag row."""
    return F.startswith(F.ltrim(xml, F.lit(" \t\r\n")), F.lit("</gml:FeatureCollection"))


def feature_rows(members: DataFrame) -> DataFrame:
    """The feature rows of every extract file (neither the header nor the closing tag)."""
    return members.filter((F.col("position") > 0) & ~is_trailer(F.col("xml")))


def spread(members: DataFrame) -> DataFrame:
    """Spread member rows over the cluster before parsing.

    A table written as a few large row groups reads as a few partitions, and the
    XML parse takes far longer than moving a row to another task.
    """
    return members.repartition("extract_file", "position")


def checked_members(members: DataFrame) -> DataFrame:
    """Members with the document checks enforced while they stream through.

    A DOCTYPE in the header or a feature row that is not closed fails the job. The
    check is a filter, so it runs in the same pass as the parse and is never pruned.
    """
    closed = F.substring_index("xml", "</gml:featureMember>", -1).rlike(r"\A[ \t\r\n]*+\z")
    bad = (
        ((F.col("position") == 0) & F.instr(F.col("xml"), "<!DOCTYPE").cast("boolean"))
        | ((F.col("position") > 0) & ~is_trailer(F.col("xml")) & ~closed)
    )
    msg = F.concat(F.lit("Refusing extract "), F.col("extract_file"), F.lit(" at position "),
                   F.col("position").cast("string"),
                   F.lit(": a DOCTYPE declaration or a truncated feature"))
    return members.filter(F.when(bad, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))


def element_text(xml: Column, element: str) -> Column:
    """Text of the first ``<element>…</element>`` by pattern, NULL when absent.

    Used only as a cheap pre-filter before the real parse.
    """
    pattern = f"<{element}>([^<]*)</{element}>"
    return F.when(xml.rlike(pattern), F.regexp_extract(xml, pattern, 1))


def type_prefilter(features: DataFrame, type_keys: list[str]) -> DataFrame:
    """Keep rows whose feature type, read by pattern, is one of ``type_keys`` ignoring case."""
    pattern = "<app:navneobjekttype>([^<]*)</app:navneobjekttype>"
    return features.filter(F.lower(F.regexp_extract(F.col("xml"), pattern, 1)).isin(type_keys))


def parse_features(features: DataFrame, *fields: str) -> DataFrame:
    """Parse feature rows once; adds ``f`` (the ``app:Sted`` struct) and ``corrupt`` (the raw text when malformed)."""
    parsed = F.from_xml(F.col("xml"), feature_schema(*fields), XML_OPTIONS)
    keep = [c for c in features.columns if c != "xml"]
    return with_once(features, {"_p": parsed}, keep).select(
        *keep,
        F.col(f"_p.`{STED}`").alias("f"),
        F.col(f"_p.{CORRUPT}").alias("corrupt"),
    )


def field(name: str) -> Column:
    return F.col(f"f.`{name}`")


def parse_type_list(types: str | list[str]) -> list[str]:
    """A comma-separated list of feature types, entries trimmed and empty ones dropped, as lower-case keys."""
    items = types.split(",") if isinstance(types, str) else list(types)
    return sorted({t.strip().lower() for t in items if t is not None and t.strip()})
