"""Replace personal data by surrogates of the same kind.

The same person, number or address gets the same surrogate wherever it
stands, in whatever notation, and different ones never share one: all
surrogates are checked against each other and against the real data, and
those that collide are drawn anew. Given and family names are replaced
each on their own, so a person's full and short names still belong together.
Surrogates follow from a secret key, so that nobody else can repeat the
assignment.
"""

from __future__ import annotations

import os
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlake.session import shared_dir
from boardlake.sources.tables import read_table

#: Titles before a name, by gender.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Г-жа|Госпожа"
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|Г-н|Господин"
#: A name without the 's of a possessive.
WORD = r"\p{Lu}[\p{L}'-]*\p{L}(?<!'s)"
NAME = rf"(?:{FEMALE_TITLES}|{MALE_TITLES})\.?\x20{WORD}(?:\x20{WORD})?"
#: Ten digits in groups of 3-3-4, maybe behind a country; numbers of up to 15 digits with + and a country; and French, German and Spanish ones without.
PHONES = [
    r"\+?(?:[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}",
    r"\+[1-9](?:[\x20./()-]{0,2}[0-9]){7,14}(?![0-9])",
    r"0[1-9](?:[\x20.-]?[0-9]{2}){4}",
    r"0(?=[1-9][0-9]{1,4}(?:\x20?[/-]\x20?|\x20)[0-9]{2})[1-9](?:[\x20/-]{0,3}[0-9]){7,10}(?![0-9])",
    r"[6-9][0-9]{2}(?:(?:[\x20.-][0-9]{3}){2}|(?:[\x20.-][0-9]{2}){3})",
]
#: Country codes of one and two digits; all others have three.
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
#: What is searched for, in the order in which a text is read. An address has up to 64 characters before the @ and 127 labels
#: behind it; without these bounds, long texts without spaces would take time with the square of their length.
PATTERNS = {
    "email": r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+){1,126}",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[3-6][0-9]{3}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": rf"(?<![0-9A-Za-z])(?:{'|'.join(PHONES)})(?![0-9A-Za-z])",
    "name": NAME,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
FIRST_NAMES = {
    ("latin", "f"): ["Anna", "Clara", "Elena", "Ines", "Julia", "Laura", "Marta", "Nora"],
    ("latin", "m"): ["Adrian", "Bruno", "David", "Felix", "Hugo", "Leon", "Martin", "Oscar"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
HEX = "0123456789abcdef"
#: Letters that stand for hexadecimal digits, so that digests read as syllables.
CONSONANTS, VOWELS = "bdfgklmnprstvzhj", "aeiouaeiouaeioua"
#: The same letters in Latin and Cyrillic script.
LATIN, CYRILLIC = "bdfgklmnprstvzhjaeiou", "бдфгклмнпрствзхжаеиоу"


def _title() -> Column:
    return F.regexp_extract("value", rf"^({FEMALE_TITLES}|{MALE_TITLES})\.?\x20", 0)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _name_parts(value: Column) -> Column:
    """The given name, if there are two names, and the family name behind a title."""
    words = F.split(F.regexp_replace(value, rf"^(?:{FEMALE_TITLES}|{MALE_TITLES})\.?\x20", ""), " ")
    gender = F.when(value.rlike(rf"^(?:{FEMALE_TITLES})\.?\x20"), F.lit("f")).otherwise(F.lit("m"))
    script = F.when(value.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))
    given = lambda j: (j == 0) & (F.size(words) > 1)
    # Latin family names are the same for all genders.
    return F.transform(words, lambda word, j: F.struct(
        F.when(given(j), F.lit("given")).otherwise(F.lit("family")).alias("kind"),
        F.when(given(j) | (script == "cyrillic"), F.concat_ws(" ", script, gender)).otherwise(script).alias("traits"), word.alias("original")))


def _known_parts(value: Column, names: Column) -> Column:
    """The parts of a name as they are in ``names``, the parts of all titled names of the text."""
    def known(part):
        same = F.filter(names, lambda n: n["original"] == part["original"])
        return F.coalesce(F.get(F.filter(same, lambda n: n["kind"] == part["kind"]), F.lit(0)), F.get(same, F.lit(0)), part)
    return F.transform(_name_parts(value), known)


def _pattern(names: Column) -> Column:
    """What to search for in a text: all kinds, and the names known from it where they stand without a title."""
    one = F.concat(F.lit("(?:"), F.array_join(F.array_distinct(F.transform(names, lambda n: n["original"])), "|"), F.lit(")"))
    return F.when(F.size(names) > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})"), one, F.lit(r"(?:\x20"), one, F.lit(r")?(?!\p{L})"))).otherwise(F.lit(ANY))


def _entities(value: Column, names: Column) -> Column:
    """What an occurrence stands for, a name in parts: kind, traits a surrogate must share, and the value without its notation."""
    kind = reduce(lambda rest, k: F.when(value.rlike(f"^(?:{PATTERNS[k]})$"), F.lit(k)).otherwise(rest), reversed(PATTERNS), F.lit("name"))
    original = F.when(kind == "email", F.lower(value)).when(kind == "ip", value).otherwise(_digits(value))
    # How many digits of a phone number stay: its country, or the 0 before an area.
    digits = F.length(original)
    country = F.length(F.regexp_extract(value, rf"^\+({COUNTRY})", 1))
    stay = F.when(country > 0, country).when(original.startswith("0"), 1).otherwise(F.greatest(digits - 10, F.lit(0)))
    traits = F.when(kind == "phone", stay.cast("string")).otherwise(F.lit(""))
    return F.when(kind == "name", _known_parts(value, names)).otherwise(F.array(F.struct(kind.alias("kind"), traits.alias("traits"), original.alias("original"))))


def _syllables(digest: Column, start: int, count: int) -> Column:
    letters = [F.translate(F.substring(digest, start + i, 1), HEX, VOWELS if i % 2 else CONSONANTS) for i in range(count)]
    return F.concat(*letters)


def _surrogate(key: str) -> Column:
    """A surrogate for (kind, traits, original, attempt), without notation."""
    kind, original = F.col("kind"), F.col("original")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, original, "attempt"), 256)
    digits = F.translate(digest, "abcdef", "271934")
    number = lambda start, low, size: (F.conv(F.substring(digest, start, 4), 16, 10).cast("int") % size + low).cast("string")
    # A card keeps its issuer's first digit and ends in a valid check digit.
    body = F.concat(F.substring(original, 1, 1), F.substring(digits, 1, 14))
    total = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 1, F.lit(2) * F.substr(body, i, F.lit(1)).cast("int") - F.when(F.substr(body, i, F.lit(1)).cast("int") > 4, 9).otherwise(0)).otherwise(F.substr(body, i, F.lit(1)).cast("int")))
    card = F.concat(body, ((10 - total % 10) % 10).cast("string"))
    # A phone number keeps its first digits, as many as its traits say, and its length.
    drawn = F.concat(number(1, 200, 800), number(5, 200, 800), F.substring(digits, 9, 56))
    phone = F.substr(F.concat(F.expr("substring(original, 1, try_cast(traits AS int))"), drawn), F.lit(1), F.length(original))
    in_script = lambda word: F.when(F.col("traits").startswith("cyrillic"), F.translate(word, LATIN + LATIN.upper(), CYRILLIC + CYRILLIC.upper())).otherwise(word)
    # Names get longer with each collision, so there is always a free one.
    made_up = in_script(F.initcap(F.substr(_syllables(digest, 9, 24), F.lit(1), 6 + 2 * F.col("attempt"))))
    # The lists are short, so a given name that is drawn again is made up.
    given = reduce(lambda rest, item: F.when((F.col("attempt") == 0) & (F.col("traits") == " ".join(item[0])), F.get(
        F.array(*map(F.lit, item[1])), F.conv(F.substring(digest, 1, 4), 16, 10).cast("int") % len(item[1]))).otherwise(rest), FIRST_NAMES.items(), made_up)
    ending = F.when(F.col("traits") == "cyrillic f", F.lit("ва")).when(F.col("traits") == "cyrillic m", F.lit("в")).otherwise(F.lit(""))
    name = F.when(kind == "given", given).otherwise(F.concat(made_up, ending))
    email = F.concat(_syllables(digest, 1, 8), F.lit("."), F.substring(digits, 9, 2), F.lit("@"), _syllables(digest, 13, 6), F.lit(".example"))
    address = F.concat_ws(".", number(1, 1, 223), number(5, 0, 256), number(9, 0, 256), number(13, 1, 254))
    return F.when(kind == "email", email).when(kind == "ip", address).when(kind == "card", card).when(kind == "phone", phone).otherwise(name)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One ``surrogate`` for each distinct (``kind``, ``traits``, ``original``), unlike all others and all originals of its kind.

    Of entities that draw the same surrogate, the first in order keeps
    it; the others draw again until none collide.
    """
    shared_dir(entities.sparkSession)
    identity = ["kind", "traits", "original"]
    taken = entities.select("kind", F.col("original").alias("surrogate")).distinct()
    drawn = entities.select(*identity).distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)).checkpoint()
    while True:
        keeper = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "traits", "original")).alias("keeper"), F.count(F.lit(1)).alias("n"))
        doubled = keeper.filter("n > 1").select("kind", "surrogate", "keeper")
        real = keeper.join(taken, ["kind", "surrogate"], "left_semi").select("kind", "surrogate", F.lit(None).cast("struct<attempt:int,traits:string,original:string>").alias("keeper"))
        clashes = doubled.join(real, ["kind", "surrogate"], "left_anti").unionByName(real).checkpoint()
        if clashes.isEmpty():
            return drawn.select(*identity, "surrogate")
        judged = drawn.join(clashes.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left")
        again = F.col("clash") & ~F.coalesce(F.struct("attempt", "traits", "original") == F.col("keeper"), F.lit(False))
        drawn = judged.select(*identity, (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt")).withColumn("surrogate", _surrogate(key)).checkpoint()


def _in_notation() -> Column:
    """The surrogate written as its occurrence is: digits take the places of digits, and titles stay before the first name."""
    place = lambda i: F.length(_digits(F.substr("value", F.lit(1), i + 1)))
    written = F.array_join(F.transform(F.split("value", ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr("surrogate", place(i), F.lit(1))).otherwise(c)), "")
    return F.when(F.col("kind").isin("card", "phone"), written).when(F.col("kind").isin("given", "family") & (F.col("j") == 0), F.concat(_title(), "surrogate")).otherwise(F.col("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_entities`` and ``text`` with surrogates; null texts stay null.

    Only texts that hold personal data move between machines. Repeated
    rows are treated alike.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    clean = rows.filter(~F.coalesce(F.col("text").rlike(ANY), F.lit(False))).select("doc_id", F.lit(0).alias("n_entities"), "text")
    names = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)), _name_parts))
    found = rows.filter(F.col("text").rlike(ANY)).withColumn("names", names).withColumn("pattern", _pattern(F.col("names"))).select(
        "doc_id", F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")).alias("row"), "names", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("found"), F.split("text", F.col("pattern"), -1).alias("between"))
    each = found.dropDuplicates(["row"]).select("row", "names", F.posexplode("found").alias("i", "value")).select(
        "row", "i", "value", F.posexplode(_entities(F.col("value"), F.col("names"))).alias("j", "e")).select("row", "i", "j", "value", "e.*").checkpoint()
    named = each.join(assign_surrogates(each, key), ["kind", "traits", "original"]).select("row", "i", "j", _in_notation().alias("new"))
    in_order = named.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("i", "j", "new"))).alias("new"))
    written = F.transform("new", lambda new: F.concat(F.when(new["j"] == 0, F.get("between", new["i"])).otherwise(F.lit(" ")), new["new"]))
    joined = F.concat(F.array_join(written, ""), F.element_at("between", -1))
    replaced = found.select("doc_id", "row", "between").join(in_order, "row").select("doc_id", (F.size("between") - 1).alias("n_entities"), joined.alias("text"))
    return clean.unionByName(replaced)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace personal data in all documents.

    Surrogates follow from the secret ``SURROGATE_KEY``. Without one a
    random key is drawn, and the next run gives other surrogates.
    """
    return replace_personal_data(read_table(spark, tables_dir, "documents"), os.environ.get("SURROGATE_KEY") or token_hex(32))
