"""Replacing personal data by surrogates of the same type and format.

An entity gets the same surrogate wherever it occurs, so texts keep their coreferences; different entities never share
one, and no surrogate is an entity of the corpus. Given and family names are entities of their own: a person who is named
after a title once is also replaced where the same text has the name without it, whole or in part. Surrogates depend on a secret key. Everything runs as Spark expressions:
entities are found by patterns, made distinct, replaced once each, and put back between the unchanged parts of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summitry.session import cut_lineage

#: Titles before a name, by the gender that they tell; names after them are replaced by names of that gender.
TITLES = {"male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Sir"],
          "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], "any": ["Dr", "Prof"]}
GIVEN = {"male": "Adam Boris Carl David Erik Felix Georg Henri Ivan Jonas Karl Leon Martin Nils Oscar Paul".split(),
         "female": "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Klara Laura Maria Nora Olga Paula".split(),
         "any": "Alex Ariel Charlie Dana Eden Jamie Jessie Jordan Kim Lee Morgan Noa Robin Sam Sasha Toni".split()}
#: One for each hexadecimal digit; some make a family name.
SYLLABLES = "ba den fo gar hol jen kas lin mor nel pin ras sten tov ven wal".split()

#: Without the 's of "Hall's", but whole for "O'Brien" and "Smith-Jones"; any word of a script without capitals.
_NAME = (r"(?:\p{Lu}(?:\p{L}++|(?=['’]\p{Lu}))(?:['’-]\p{L}{2,}+(?![\p{N}@_]))*+|\p{Lo}[\p{Lo}\p{M}]++)"
         r"(?![\p{L}\p{N}._%+-]*+@)")
_ALL_TITLES = "|".join(t for x in TITLES.values() for t in x)
#: Access keys and tokens by the start that tells their kind, which surrogates keep, and the rest.
KEYS = [("A[KS]IA", "[0-9A-Z]{16}"), ("gh[pousr]_", "[0-9A-Za-z]{36,255}"), ("github_pat_", r"\w{22,255}"),
        ("glpat-", r"[\w-]{20,255}"), ("xox[abeoprs]-", "[0-9A-Za-z-]{10,255}"), ("AIza", r"[\w-]{35}"),
        ("[rs]k_(?:live|test)_", "[0-9A-Za-z]{16,255}"), ("sk-", r"(?=[A-Za-z_-]*+\d)[\w-]{20,255}"),
        ("eyJ", r"[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+")]
#: Phone numbers as written within a country.
NATIONAL = [
    r"(?:1[ .-])?[2-9]\d{2}(?:-[2-9]\d{2}-|\.[2-9]\d{2}\.| [2-9]\d{2}[ -])\d{4}",
    r"0[1-9]\d{1,4}[ /-]\d{5,8}", r"0[1-9]\d{0,4}[ /-]\d{3,4}[ -]\d{3,4}", r"0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})",
    r"0[1-9]\d{1,3}[ /-]\d{2,3}(?: \d{2,3}){2,3}", r"0(?:7\d{9}|1[567]\d{8,9})", r"00[1-9]\d{0,2}(?:[ /-]\d{2,8}){2,4}"]
#: Each starts where a run of its characters starts, so that long runs are read once.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    # Addresses in use have four digits in their first group; without "::" there are eight groups.
    "ipv6": r"(?<![\p{L}\p{N}:])(?=[a-fA-F:]*+\d)[0-9a-fA-F]{4}(?:(?::[0-9a-fA-F]{1,4}){7}"
            r"|(?::[0-9a-fA-F]{1,4}){0,6}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})?)(?!:?[\p{L}\p{N}])",
    "key": rf"(?<![\p{{L}}\p{{N}}_-])(?:{'|'.join(a + b for a, b in KEYS)})(?![\p{{L}}\p{{N}}_])",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)|"
             rf"(?<![\p{{L}}\p{{N}}+])(?<!\d[./-])(?:{'|'.join(NATIONAL)})(?![./-]?\d)(?!\p{{L}})",
    "number": r"(?<![\d.,])\d{3}-\d{2}-\d{4}(?![\d-])|(?<![\d.,])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)"
              r"|(?<![\d.,])3\d{3}[ -]\d{6}[ -]\d{4,5}(?![\d-])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "name": rf"(?<![\p{{L}}])(?:{_ALL_TITLES})\.? {_NAME}(?: {_NAME})?",
}
PATTERN = "|".join(PATTERNS.values())
#: What may be replaced: the same, but with every capitalised word in place of names after a title.
REPLACEABLE = "|".join([*(p for kind, p in PATTERNS.items() if kind != "name"), rf"(?<![\p{{L}}\p{{N}}]){_NAME}"])
#: Alphabets, each a run of code points: (first letter, how many). A letter is replaced by one of its own.
ALPHABETS = {"capital Greek": (0x391, 17), "Greek": (0x3B1, 17), "capital Cyrillic": (0x410, 32), "Cyrillic": (0x430, 32),
             "Hebrew": (0x5D0, 27), "Arabic": (0x627, 20), "Arabic from feh": (0x641, 10), "Devanagari": (0x915, 37),
             "Thai": (0xE01, 46), "kana": (0x3042, 60), "Han": (0x4E00, 20902), "Hangul": (0xAC00, 11172)}
MOST_ATTEMPTS = 40
#: Given names by gender, and family names. A word that is both counts as the last of them in this order.
NAME_KINDS = ["family", "any", "female", "male"]


def _type(entity: Column) -> Column:
    kind = F.lit("number")
    for name in ("phone", "secret", "key", "ip", "ipv6", "iban", "name", "email"):
        kind = F.when(F.regexp_like(entity, F.lit(f"^(?:{PATTERNS[name]})$")), name).otherwise(kind)
    return kind


def _hex(key: str, entity: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), entity), 256)


def _same_format(entity: Column, seed: Column) -> Column:
    """Every digit becomes a digit, and every letter one of its case and script; all else stays."""
    def letter(c: Column, i: Column) -> Column:
        # Four hexadecimal digits of the seed for each place; a longer entity goes round with a shift.
        n = F.conv(F.substring(F.concat(seed, seed), (i * 5) % 64 + 1, 4), 16, 10).cast("long") + i
        new = F.when(F.regexp_like(c, F.lit("[0-9]")), (n % 10).cast("string"))
        new = new.when(F.regexp_like(c, F.lit("[a-z]")), F.char(n % 26 + 97)).when(F.regexp_like(c, F.lit("[A-Z]")), F.char(n % 26 + 65))
        for first, size in ALPHABETS.values():
            unit = F.conv(F.hex(F.encode(c, "UTF-16BE")), 16, 10).cast("long")
            new = new.when(unit.between(first, first + size - 1), F.decode(
                F.unhex(F.lpad(F.hex(n % size + first), 4, "0")), "UTF-16BE"))
        return new.when(F.regexp_like(c, F.lit(r"\p{Lu}")), F.char(n % 26 + 65)).when(
            F.regexp_like(c, F.lit(r"\p{L}")), F.char(n % 26 + 97)).otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), letter), "")


def _surrogate(kind: Column, entity: Column, seed: Column, attempt: Column) -> Column:
    def digit(i: int) -> Column:
        return F.conv(F.substring(seed, i, 1), 16, 10).cast("int") + 1

    def pick(words: list[str], i: int) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), digit(i))

    def more(i: int) -> Column:
        # Names get longer with each attempt, so that there are enough for any number of people.
        return F.concat(*(F.when(attempt > n, pick(SYLLABLES, i + n)).otherwise("") for n in range(8)))

    given = F.concat(F.when(kind == "male", pick(GIVEN["male"], 1)).when(
        kind == "female", pick(GIVEN["female"], 1)).otherwise(pick(GIVEN["any"], 1)), more(2))
    family = F.initcap(F.concat(*(pick(SYLLABLES, i) for i in range(2, 7)), more(7)))
    name = F.when(~F.regexp_like(entity, F.lit(r"^[\p{IsLatin}'’-]+$")), _same_format(entity, seed)).when(
        kind == "family", family).otherwise(given)
    # A private network first, then the ones that are reserved for good.
    network = F.when(attempt == 0, 10).otherwise(digit(7) % 15 + 240).cast("string")
    octets = F.concat_ws(".", network, *(F.conv(F.substring(seed, i, 2), 16, 10) for i in (1, 3, 5)))
    groups = F.regexp_replace(F.concat(F.lit("fd"), F.substring(seed, 1, 30)), "(.{4})(?=.)", "$1:")
    start = F.regexp_extract(entity, f"^(?:{'|'.join(a for a, _ in KEYS)})", 0)
    access = F.concat(start, _same_format(F.substring(entity, F.length(start) + 1, F.length(entity)), seed))
    hexadecimal = F.substring(F.concat(seed, F.sha2(seed, 256)), F.lit(1), F.length(entity))
    ending = F.regexp_extract(entity, r"\.[^.]+$", 0)
    address = F.concat(_same_format(F.substring(entity, F.lit(1), F.length(entity) - F.length(ending)), seed), ending)
    return (F.when(kind.isin(NAME_KINDS), name).when(kind == "ip", octets).when(kind == "email", address)
            .when(kind == "ipv6", groups).when(kind == "key", access)
            .when(kind == "secret", F.when(entity == F.upper(entity), F.upper(hexadecimal)).otherwise(hexadecimal))
            .when(kind == "iban", F.concat(F.substring(entity, 1, 2), _same_format(F.substring(entity, F.lit(3), F.length(entity)), seed)))
            .otherwise(_same_format(entity, seed)))


def _parts(entity: Column) -> Column:
    """(entity, rank) for each name in a name with its title, and for any other entity itself; ranks are of NAME_KINDS."""
    title = F.regexp_extract(entity, rf"^(?:{_ALL_TITLES})\.? ", 0)
    plain = F.regexp_replace(title, r"\.? $", "")
    gender = F.when(plain.isin(TITLES["male"]), 3).when(plain.isin(TITLES["female"]), 2).otherwise(1)
    names = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    parts = F.transform(names, lambda name, i: F.struct(
        name.alias("entity"), F.when(i == F.size(names) - 1, 0).otherwise(gender).alias("rank")))
    return F.when(_type(entity) == "name", parts).otherwise(
        F.array(F.struct(entity.alias("entity"), F.lit(None).cast("int").alias("rank"))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for the distinct values of ``entity``; all surrogates differ, and none is an entity.

    ``rank`` is the place in NAME_KINDS of a given or family name, and null for others.
    """
    kinds = F.array(*map(F.lit, NAME_KINDS))
    table = entities.groupBy("entity").agg(F.max("rank").alias("rank")).select(
        "entity", F.when(F.col("rank").isNull(), _type(F.col("entity"))).otherwise(F.get(kinds, "rank")).alias("kind"),
        F.lit(0).alias("attempt"))
    for _ in range(MOST_ATTEMPTS):
        table = cut_lineage(table.select("entity", "kind", "attempt", _surrogate(
            F.col("kind"), F.col("entity"), _hex(key, F.col("entity"), F.col("attempt")),
            F.col("attempt")).alias("surrogate")))
        # The first to claim a value keeps it; entities themselves come before all claims.
        claims = (table.select("surrogate", "entity", "kind", "attempt", F.lit(1).alias("claim"))
                  .union(table.select("entity", "entity", "kind", "attempt", F.lit(0))))
        order = Window.partitionBy("surrogate").orderBy("claim", "attempt", "entity")
        claimed = claims.withColumn("place", F.row_number().over(order)).where("claim = 1").withColumn("taken", F.col("place") > 1)
        table = cut_lineage(claimed.select("entity", "kind", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"),
                                           "surrogate", "taken"))
        if table.where("taken").isEmpty():
            return table.select("entity", "kind", "surrogate")
    raise ValueError("there are more entities of one format than surrogates")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``, and add ``n_replaced``; other columns and texts without any stay unchanged.

    Found are mail and network addresses, phone, card, account and social security numbers, secrets in hexadecimal, access
    keys of common services, and names after a title, with all other mentions of these names in the same text. A null
    text stays null. In scripts without capitals, the one or two words after a title count as the name.
    """
    # Without any of these a text has no entity; looking for them is much cheaper than matching the patterns.
    possible = F.regexp_like("text", F.lit(f"[0-9@]|{'|'.join(a for a, _ in KEYS)}"))
    for title in (t for titles in TITLES.values() for t in titles):
        possible |= F.contains("text", F.lit(f"{title} ")) | F.contains("text", F.lit(f"{title}. "))
    # "Outer" adds no filter on the matches, for which they would be looked for twice.
    matches = cut_lineage(
        documents.where(possible).select(
            F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_of"),
            F.explode_outer(F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))).alias("match"))
        .where("match is not null"))
    places = cut_lineage(matches.select("_id", "_of", F.explode(_parts(F.col("match"))).alias("part"))
                         .select("_id", "_of", "part.entity", "part.rank"))
    table = surrogate_table(places, key)
    new = F.struct("surrogate", F.col("kind").isin(NAME_KINDS).alias("named"))
    found = (places.join(table, "entity").groupBy("_id", "_of")
             .agg(F.map_from_entries(F.collect_set(F.struct("entity", new.alias("new")))).alias("_new")))
    plain = documents.withColumn("_hash", F.xxhash64("text"))
    joined = plain.join(found, plain["doc_id"].eqNullSafe(found["_id"]) & (F.col("_hash") == F.col("_of")), "left")

    def replaced(x: Column) -> Column:
        text = F.array_join(F.zip_with(x.kept, F.zip_with(x.matches, x.new, lambda old, new: F.coalesce(new.surrogate, old)),
                                       lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
        # A given name and the family name after it are one mention.
        first = F.filter(x.new, lambda new, i: new.isNotNull() & ~F.coalesce(
            new.named & F.get(x.new, i - 1).named & (F.get(x.kept, i) == " "), F.lit(False)))
        return F.struct(text.alias("text"), F.size(first).alias("n"))

    # Each step goes through an array of one, so that it is worked out once for a text and not for each match.
    parts = F.transform(F.array(F.regexp_extract_all("text", F.lit(REPLACEABLE), F.lit(0))), lambda found: F.struct(
        F.split("text", REPLACEABLE).alias("kept"), found.alias("matches"),
        F.transform(found, lambda old: F.try_element_at("_new", old)).alias("new")))
    joined = joined.withColumn("_done", F.when(F.col("_new").isNotNull(), F.get(F.transform(parts, replaced), F.lit(0))))
    return joined.select(*(F.coalesce("_done.text", "text").alias("text") if c == "text" else plain[c]
                           for c in documents.columns if c != "n_replaced"),
                         F.coalesce("_done.n", F.lit(0)).alias("n_replaced"))


def surrogate_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # The key only has to stay secret where texts are published; then a deployment passes its own.
    return replace_personal_data(documents, "demonstration key").select("doc_id", "text", "n_replaced")
