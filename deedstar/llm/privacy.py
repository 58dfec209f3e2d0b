"""Replace personal data and secrets by keyed surrogates of the same kind and format.

Detected are e-mail addresses, IPv4 addresses, phone and card numbers, US
social security numbers, access keys, labelled passwords and tokens, and names
that follow a title.  The surrogate depends only on a secret key and the value,
so an entity has the same surrogate wherever it occurs.  Digits stay digits,
letters keep their case and script, card numbers keep a valid check digit, and
names keep the gender of their title.

Two entities may by chance get the same surrogate, or one that another entity
really has.  All distinct entities are checked for that before any text is
rewritten, and those in conflict draw again until every surrogate is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstar.session import reliable_checkpoint, shuffle_partitions

TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Sra", "госпожа"],
    "any": ["Dr", "Prof"],
}
# Endings of invented given and family names, by gender.
ENDINGS = {
    ("male", "latin"): ("o", ""), ("female", "latin"): ("a", ""), ("any", "latin"): ("i", ""),
    ("male", "cyrillic"): ("ий", "ов"), ("female", "cyrillic"): ("а", "ова"), ("any", "cyrillic"): ("и", "ов"),
}
SYLLABLES = {
    "latin": ["ba", "del", "fen", "gar", "hol", "ka", "lin", "mor", "nes", "pol", "ra", "sen", "tur", "ven", "wal", "zim"],
    "cyrillic": ["ба", "вел", "гор", "дал", "зим", "кар", "лен", "мор", "нес", "пол", "ра", "сев", "тур", "фед", "чер", "ян"],
}
# Letters are replaced within their row, so hexadecimal values stay hexadecimal.
ALPHABETS = [
    "0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзиклмнопрстуфхцчшщэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ",
]

_ANY_LETTER = "abcdefghijklmnopqrstuvwxyz"

_TITLE = r"(?<!\p{L})(?:" + "|".join(t for names in TITLES.values() for t in names) + r")\.?[  ]"
_LABEL = r"(?i:(?<![a-z])(?:token|password|passwd|secret|api[_-]?key)[ ]?[=:][ ]?[\"']?)"
_WORD = r"[\p{L}\p{N}._%+-]"
ENTITY = "|".join([
    rf"(?<!{_WORD}){_WORD}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)+",
    rf"{_LABEL}(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{{8,}}+",
    r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    r"(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d)",
    r"(?<!\d)\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    r"(?<![\d-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    rf"{_TITLE}\p{{Lu}}[\p{{L}}-]*+(?:[ ]\p{{Lu}}[\p{{L}}-]*+)?",
])
# A phone, card or social security number, in any format.
_NUMBER = r"^[0-9() -]*(?:\.[0-9() -]+){0,2}$"
# A cheap test that every text with an entity passes.
MAY_HAVE_ENTITY = rf"[0-9@]|AKIA|{_LABEL}|{_TITLE}"
# What a surrogate keeps from the start of an entity.
_KEPT = rf"^(?:{_LABEL}|AKIA|\+\d{{1,3}}|{_TITLE})"


def _draw(digest: Column, position: Column) -> Column:
    """A number from 0 to 65535 for a position, from a digest of 128 hexadecimal digits."""
    return F.conv(F.substring(digest, (position * 4) % 124 + 1, F.lit(4)), 16, 10).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), number % len(values))


def _same_format(value: Column, digest: Column) -> Column:
    """The value with every letter and digit replaced within its alphabet; letters of other scripts become Latin."""

    def replace(char: Column, i: Column) -> Column:
        other = F.substring(F.lit(_ANY_LETTER), _draw(digest, i) % len(_ANY_LETTER) + 1, F.lit(1))
        out = F.when(char.rlike(r"[\p{L}\p{N}]"), other).otherwise(char)
        for alphabet in ALPHABETS:
            drawn = F.substring(F.lit(alphabet), _draw(digest, i) % len(alphabet) + 1, F.lit(1))
            out = F.when(F.instr(F.lit(alphabet), char) > 0, drawn).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), replace), "")


def _check_sum(digits: Column) -> Column:
    """The sum of a card number's digits modulo 10, every second one doubled, from the right; 0 if valid."""

    def weigh(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (i % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)

    weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(weighed, F.lit(0), lambda total, n: total + n) % 10


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _number(value: Column, digest: Column) -> Column:
    """A number with other digits in the same format; a card number with a valid last digit keeps one.

    Only the digits count, so one number written in two formats stays one number.
    """
    plain = _digits(value)
    drawn = F.array_join(F.transform(F.split(plain, ""), lambda _, i: (_draw(digest, i) % 10).cast("string")), "")
    body = F.substring(drawn, F.lit(1), F.length(drawn) - 1)
    missing = _check_sum(F.concat(body, F.lit("0")))
    card = (F.length(plain) >= 13) & (_check_sum(plain) == 0)
    drawn = F.when(card, F.concat(body, ((F.lit(10) - missing) % 10).cast("string"))).otherwise(drawn)

    def place(char: Column, i: Column) -> Column:
        before = F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(char.between("0", "9"), F.substring(drawn, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), place), "")


def _name(kept: Column, value: Column, digest: Column, given_digest: Column, attempt: Column) -> Column:
    """A family name of the same script, after a given name if there was one; both follow the title's gender.

    Given names have a digest of their own, so relatives stay different people.
    """
    title = F.regexp_extract(kept, r"\p{L}+", 0)
    out = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        def invented(drawn: Column, first: int, last: Column, syllables: list[str] = syllables) -> Column:
            return F.initcap(F.array_join(F.transform(F.sequence(F.lit(first), last), lambda i: _pick(syllables, _draw(drawn, i))), ""))

        for gender, titles in TITLES.items():
            given_end, family_end = ENDINGS[gender, script]
            given = F.concat(invented(given_digest, 1, F.lit(4)), F.lit(given_end + " "))
            full = F.concat(F.when(value.contains(" "), given).otherwise(F.lit("")), invented(digest, 5, attempt + 7), F.lit(family_end))
            fits = title.isin(titles) & (value.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"))
            out = F.when(fits, full).otherwise(out)
    return out


def _parts(entity: Column) -> tuple[Column, Column]:
    """What is kept from the start of an entity, and the value to replace."""
    kept = F.regexp_extract(entity, _KEPT, 0)
    return kept, F.substring(entity, F.length(kept) + 1, F.length(entity))


def identity(entity: Column) -> Column:
    """What two mentions of an entity have in common: the value, a number's digits, or a family name with its title's gender."""
    kept, value = _parts(entity)
    female = F.regexp_extract(kept, r"\p{L}+", 0).isin(TITLES["female"])
    family = F.concat(F.element_at(F.split(value, " "), -1), F.when(female, " f").otherwise(" m"))
    return F.lower(F.when(kept.rlike(_TITLE), family).when(value.rlike(_NUMBER), _digits(value)).otherwise(value))


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity; each ``attempt`` gives another one."""
    kept, value = _parts(entity)
    digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), identity(entity)), 512)
    given = F.sha2(F.concat_ws("|", F.lit(key), F.lower(F.substring_index(value, " ", 1))), 512)
    top_level = F.regexp_extract(value, r"\.[^.]*$", 0)
    address = F.substring(value, F.lit(1), F.length(value) - F.length(top_level))
    # Short addresses can run out of forms; late draws are longer.
    more = F.repeat(F.lit("a"), F.greatest(attempt - 5, F.lit(0)))
    octets = F.transform(F.split(value, r"\."), lambda _, i: (_draw(digest, i) % 254 + 1).cast("string"))
    new = (
        F.when(kept.rlike(_TITLE), _name(kept, value, digest, given, attempt))
        .when(value.contains("@"), F.concat(_same_format(F.concat(address, more), digest), top_level))
        .when(value.rlike(r"^\d+(\.\d+){3}$"), F.array_join(octets, "."))
        .when(value.rlike(_NUMBER), _number(value, digest))
        .otherwise(_same_format(value, digest))
    )
    return F.concat(kept, new)


def entities_of(text: Column) -> Column:
    """All entities of a text in order; an empty array for NULL."""
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    return F.when(text.rlike(MAY_HAVE_ENTITY), found).otherwise(F.array().cast("array<string>"))


def entities_in_conflict(docs: DataFrame, key: str) -> DataFrame:
    """Entities that need another draw: ``identity`` and ``attempt`` (1 or more)."""
    mentions = docs.select(F.explode(F.array_distinct(entities_of(F.col("text")))).alias("entity"))
    entities = mentions.groupBy(identity(F.col("entity")).alias("identity")).agg(F.min("entity").alias("entity"))
    # Entities are short and slow to draw for, so they are spread by number, not by size.
    spread = entities.repartition(shuffle_partitions(docs.sparkSession), "identity")
    drawn = reliable_checkpoint(spread.withColumn("attempt", F.lit(0)))
    while True:
        named = drawn.withColumn("surrogate", surrogate(F.col("entity"), F.col("attempt"), key))
        named = named.withColumn("drawn", identity(F.col("surrogate")))
        first = Window.partitionBy("drawn").orderBy("attempt", "identity")
        real = drawn.select(F.col("identity").alias("drawn"), F.lit(True).alias("real"))
        checked = named.withColumn("place", F.row_number().over(first)).join(real, "drawn", "left")
        again = (F.col("place") > 1) | F.coalesce("real", F.lit(False))
        checked = reliable_checkpoint(checked.select("identity", "entity", "attempt", again.alias("again")))
        if checked.where("again").isEmpty():
            return checked.where(F.col("attempt") > 0).select("identity", "attempt")
        drawn = checked.select("identity", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities``, the number of replacements.

    NULL and empty texts stay as they are.  Repeated rows get equal texts.  A
    column ``n_entities`` that ``docs`` already has is replaced.
    """
    kept = [c for c in docs.columns if c != "n_entities"]
    rows = docs.select(*kept, entities_of(F.col("text")).alias("_found"))
    conflicts = entities_in_conflict(docs, key)
    redraws = not conflicts.isEmpty()
    if redraws:
        mentions = rows.select(F.col("doc_id").alias("_id"), F.explode(F.array_distinct("_found")).alias("_entity"))
        redrawn = mentions.select("_id", identity(F.col("_entity")).alias("identity")).distinct()
        redrawn = redrawn.join(conflicts, "identity").groupBy("_id").agg(
            F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_attempts")
        )
        rows = rows.join(redrawn, F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    def replacement(entity: Column) -> Column:
        redrawn = F.try_element_at("_attempts", identity(entity)) if redraws else F.lit(None)
        return surrogate(entity, F.coalesce(redrawn, F.lit(0)), key)

    between = F.split("text", ENTITY, -1)
    pieces = F.zip_with(between, F.transform("_found", replacement), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in kept]
    return rows.select(*columns, F.size("_found").cast("long").alias("n_entities"))
