"""Replace personal data by invented stand-ins of the same kind.

Entities are found by patterns and replaced by surrogates drawn with a secret
key: the same entity gets the same surrogate everywhere, so references between
texts survive, and without the key nobody can tell which entity it was.  A
surrogate keeps its entity's type and format: digits stay digits and all
punctuation stays in place.  Mail addresses move to a reserved domain and come
out in lower case.  Names after a title keep their gender and script.

Two entities may draw the same surrogate, or one that really occurs.  All
distinct entities of the corpus are compared, and those in conflict draw again
until every surrogate is different.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import reloaded

#: A group of digits that does not begin an internet address.
_GROUP = r"(?![0-9]{1,3}\.[0-9]{1,3}\.)[0-9]"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words that mark the number behind them as a phone number.
_PHONE_WORDS = "phone|tel|call|fax|mobile|cell|telefon|handy|mobil|téléphone|portable|teléfono|móvil|тел|телефон"
#: Patterns by entity type; where several match at one place, the first wins.  Runs are entered only at
#: their start and never given back, so that long texts without spaces and long lists of numbers take linear time.
#: Numbers count only in the format of a card or phone number or behind a word for one: dates, times, amounts and
#: versions stay.
ENTITIES = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+){0,30}\.[A-Za-z]{2,}",
    "address": rf"(?<![\w.])(?<!\b(?i:version|release|build|ver|v)[. ]{{0,2}}){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.[0-9])",
    "account": r"(?<![\w])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\w])",
    "card": (
        r"(?<![\w.+-])(?:[0-9]{15,16}|[0-9]{19}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}"
        r"|(?!(?:(?:19|20)[0-9]{2}[ -]){3})[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w]|[.-][0-9])"
    ),
    "phone": (
        rf"(?<![\w.+-])(?:\+[0-9]{{1,3}}(?:[ .-]?\([0-9]{{1,5}}\))?(?:[ .-]?{_GROUP}{{2,12}}+){{1,5}}"
        rf"|\([0-9]{{2,5}}\) ?[0-9]{{3,8}}+(?:[ -]{_GROUP}{{2,5}}+){{0,2}}"
        r"|0[0-9]{2,4}[ /-][0-9]{4,8}|[2-9][0-9]{2}[.-][0-9]{3}[.-][0-9]{4}|555-[0-9]{4}"
        rf"|(?<=\b(?i:{_PHONE_WORDS})\b[^\w\n]{{0,3}})(?![0-9]{{4}}-[0-9]{{2}}-|[0-9]{{1,2}}[./:])[0-9]{{2,12}}+(?:[ /-]{_GROUP}{{2,8}}+){{0,4}})"
        r"(?![\w]|-[0-9])"
    ),
}
#: Titles before a name, by gender; names in Chinese and Japanese come before theirs.
TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа|السيدة",
    "male": "Mr|Dr|Herr|Monsieur|Señor|Sr|г-н|господин|السيد",
}
_NAME = r"(?:\p{Lu}[\p{L}’'-]+(?: \p{Lu}[\p{L}’'-]+){0,3}|\p{IsArabic}{2,})"
_TITLED = {gender: rf"(?<=(?<!\p{{L}})(?:{titles})\.? ){_NAME}" for gender, titles in TITLES.items()}
_TITLED["female"] += r"|\p{IsHan}{2,3}(?=女士|小姐|太太)"
_TITLED["male"] += r"|\p{IsHan}{2,3}(?=先生|さん|様|氏)"
#: Given names by gender and script; a name is replaced from the list of its kind.
NAMES = {
    "female_latin": "Anna Maria Sofia Emma Julia Laura Clara Marie Alice Elena Nora Ida Lucia Mary Linda Susan".split(),
    "male_latin": "Paul David Lukas Felix Jonas Peter Martin Oscar Hugo Victor Simon Daniel John James Robert Thomas".split(),
    "female_cyrillic": "Анна Мария Ольга Елена Ирина Наталья Светлана Татьяна".split(),
    "male_cyrillic": "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил".split(),
}
#: Syllables appended to a given name, so that a short list still gives every name a surrogate of its own.
ENDINGS = {"latin": "ba de fi go lu ma ne ri so tu va wen".split(), "cyrillic": "ба де ли го лу ма не ри со ту ва вен".split()}
ANY = "|".join(f"(?:{pattern})" for pattern in ENTITIES.values())
#: Values of one octet of a made-up internet address.
OCTETS = 254
#: From this attempt on, stand-ins get longer than the entity, as those of its own length run out.
LONGER = 8


def _digest(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _pick(choices: list[str], digest: Column, place: int) -> Column:
    number = F.conv(F.substring(digest, place, 8), 16, 10).cast("long")
    return F.element_at(F.array(*[F.lit(c) for c in choices]), (number % len(choices) + 1).cast("int"))


def _type(entity: Column) -> Column:
    """The first type that an entity found by ``ANY`` can be, told by its form alone; names match none."""
    kind = F.lit("name")
    forms = {
        "phone": r"^[+(0-9][0-9 ()./-]*$", "card": r"^[0-9]{15,19}$|^[0-9]{4}[ -][0-9]{4,6}[ -][0-9 -]{5,}$",
        "account": r"^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$", "address": rf"^{_OCTET}(?:\.{_OCTET}){{3}}$", "email": "@",
    }
    for name, form in forms.items():
        kind = F.when(entity.rlike(form), name).otherwise(kind)
    return kind


def _reshaped(entity: Column, digest: Column) -> Column:
    """The entity with every ASCII letter and digit drawn anew, case and other characters kept."""
    letters = F.split(entity, "")

    def draw(letter: Column, i: Column, seed: Column) -> Column:
        number = F.conv(F.substring(F.sha2(F.concat(seed, i.cast("string")), 256), 1, 6), 16, 10).cast("int")
        return (
            F.when(letter.rlike("[0-9]"), (number % 10).cast("string"))
            .when(letter.rlike("[a-z]"), F.char(number % 26 + 97))
            .when(letter.rlike("[A-Z]"), F.char(number % 26 + 65))
            .otherwise(letter)
        )

    # As an array element the digest is computed once, not again for every letter.
    seeds = F.array(digest)
    drawn = F.transform(seeds, lambda seed: F.array_join(F.transform(letters, lambda x, i: draw(x, i, seed)), ""))
    return F.element_at(drawn, 1)


def surrogate(entity: Column, kind: Column, gender: Column, key: str, attempt: Column) -> Column:
    """A stand-in for ``entity``; another ``attempt`` gives another one."""
    digest = _digest(key, kind, gender, F.lower(entity), attempt)
    octet = [(F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") % OCTETS + 1).cast("string") for i in range(4)]
    # Private addresses first, then any, then documentation addresses of the longer kind.
    first = F.when(attempt < LONGER // 2, F.lit("10")).otherwise(octet[3])
    groups = [F.substring(digest, 17 + 4 * i, 4) for i in range(6)]
    address = F.when(attempt < LONGER, F.concat_ws(".", first, *octet[:3])).otherwise(F.concat_ws(":", F.lit("2001:db8"), *groups))
    more = F.when(attempt >= LONGER, F.substring(digest, 40, 12)).otherwise("")
    local = F.substring_index(entity, "@", 1)
    name = F.lit(None).cast("string")
    for kind_of, names in NAMES.items():
        sex, script = kind_of.split("_")
        fits = (gender == sex) & (entity.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"))
        ends = F.concat(*[F.when(attempt > n, _pick(ENDINGS[script], digest, 9 + 8 * n)).otherwise("") for n in range(5)])
        name = F.when(fits, F.concat(_pick(names, digest, 1), ends)).otherwise(name)
    return (
        F.when(kind == "email", F.concat(_reshaped(local, digest), more, F.lit("@example.org")))
        .when(kind == "address", address)
        .when(kind == "name", F.concat(name, F.translate(more, "0123456789", "ghijklmnop")))
        .otherwise(F.concat(_reshaped(entity, digest), F.translate(more, "abcdef", "012345")))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, gender, surrogate`` for distinct ``entities`` (``entity, kind, gender``), no surrogate twice.

    Each pass draws for the entities that are still open and settles those
    whose draw is new; of several with one draw, the first in order keeps it.
    Very small spaces, such as the octets of an address, need a few passes.
    """
    rows = reloaded(entities.withColumn("attempt", F.lit(0)), "entities")
    taken = rows.select(F.col("entity").alias("surrogate"))
    settled = None
    while not rows.isEmpty():
        drawn = reloaded(
            rows.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), F.col("gender"), key, F.col("attempt"))),
            "drawn",
        )
        free = drawn.join(taken, "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min(F.struct("entity", "gender")).alias("f"))
        kept = reloaded(first.select("f.entity", "f.gender", "surrogate"), "settled")
        settled = kept if settled is None else settled.union(kept)
        taken = taken.union(kept.select("surrogate"))
        rows = drawn.join(kept, ["entity", "gender"], "left_anti").drop("surrogate").withColumn("attempt", F.col("attempt") + 1)
    return settled if settled is not None else rows.select("entity", "gender", F.lit("").alias("surrogate"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_entities`` for every row of ``documents`` (``doc_id, text``).

    ``text`` has a surrogate in place of every entity; all else is unchanged.
    An entity is matched without regard to letter case, so ``A@b.org`` and
    ``a@b.org`` stay the same person.  A person is known by a title; each word of
    the name is then replaced wherever the text has it.  Null texts stay null
    with 0 entities.  Repeated rows come out alike.  Other columns are ignored.
    """
    rows = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    named = F.col("text").rlike("|".join([*TITLES.values(), "女士|小姐|太太|先生|さん|様|氏"]))
    for gender, titled in _TITLED.items():
        words = F.split(F.array_join(F.regexp_extract_all("text", F.lit(titled), F.lit(0)), " "), " ")
        rows = rows.withColumn(gender, F.when(named, F.array_remove(F.array_distinct(words), "")))
    names = F.array_join(F.array_union("female", "male"), "|")
    # A text with names is searched for these words too.
    both = F.concat(F.lit(ANY + r"|(?<!\p{IsAlphabetic})(?:"), names, F.lit(r")(?!\p{IsAlphabetic}(?<!\p{IsHan}|\p{IsHiragana}))"))
    rows = rows.withColumn("pattern", F.when(F.length(names) > 0, both).otherwise(ANY))

    def describe(piece: Column) -> Column:
        entity = piece["entity"]
        kind = _type(entity)
        here = {g: piece["gap"].rlike(rf"(?:{titles})\.? $") for g, titles in TITLES.items()}
        female = here["female"] | (~here["male"] & F.array_contains("female", entity))
        gender = F.when(kind != "name", "").when(female, "female").otherwise("male")
        return F.struct(
            piece["gap"].alias("gap"), entity.alias("entity"), F.when(entity.isNotNull(), kind).alias("kind"), gender.alias("gender")
        )

    pieces = F.arrays_zip(F.split("text", F.col("pattern"), -1).alias("gap"), F.regexp_extract_all("text", "pattern", F.lit(0)).alias("entity"))
    # Most texts hold no digit, @ or title, which is quickly seen.
    likely = F.col("text").rlike("[0-9@]") | (F.length(names) > 0)
    rows = rows.withColumn("pieces", F.when(likely, F.transform(pieces, describe)))
    rows = rows.withColumn("pieces", F.when(F.size("pieces") > 1, F.col("pieces")))
    scanned = reloaded(
        rows.select("doc_id", "row", F.when(F.col("pieces").isNull(), F.col("text")).alias("text"), "pieces"), "scanned"
    )

    single = scanned.where("pieces IS NOT NULL").select("row", F.posexplode("pieces")).where("col.kind IS NOT NULL")
    single = single.select("row", "pos", F.lower("col.entity").alias("entity"), "col.kind", "col.gender")
    drawn = reloaded(assign_surrogates(single.select("entity", "kind", "gender").distinct(), key), "surrogates")
    named = single.join(drawn, ["entity", "gender"]).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "surrogate"))).alias("drawn")
    )

    joined = scanned.join(named, "row", "left")
    replaced = F.array_join(
        F.transform(
            "pieces",
            lambda piece, i: F.concat(
                piece["gap"],
                F.coalesce(
                    F.when(piece["kind"] == "account", F.upper(F.col("drawn")[i])),
                    F.col("drawn")[i],
                    piece["entity"],
                    F.lit(""),
                ),
            ),
        ),
        "",
    )
    return joined.select(
        "doc_id",
        F.coalesce("text", replaced).alias("text"),
        F.coalesce(F.size("drawn"), F.lit(0)).cast("long").alias("n_entities"),
    )


def documents_without_personal_data(spark, sf_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key comes from the session setting ``orderlens.surrogate.key``, which
    keeps reruns alike.  Without one, each run draws a secret key of its own.
    """
    key = spark.conf.get("orderlens.surrogate.key", None) or token_hex(32)
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
