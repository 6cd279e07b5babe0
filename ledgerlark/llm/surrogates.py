"""Personal data replaced by surrogates of the same type and format.

A surrogate follows from a secret key and the entity alone, so one person keeps one surrogate in all documents.
Numbers go through a keyed permutation of the numbers of their length (a Feistel network), which can never give two
entities the same surrogate.  Names and mail boxes are written from a keyed hash of over 50 bits.  Listed given names
are few: one given name of the corpus owns each, the others get a second part.  A check over all entities makes sure
that no two words or addresses share a surrogate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.columns import computed_once

ROUNDS = 4
MOST_TRIES = 20

EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]++(?:\.[\p{L}\p{N}\-]++)+"
ADDRESS = r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
# Telephone, card and account numbers; dates, decimals and lists of years are none.
YEAR = r"(?:19|20)\d\d"
DATE = rf"(?:{YEAR}-\d\d?-\d\d?|\d\d?[.\-]\d\d?[.\-]{YEAR})(?!\d)"
ORDINARY = rf"(?:{DATE}|{YEAR}[ \-]{YEAR}(?!\d)|\d++\.\d++(?![ \-.]?\d))"
NUMBER = (rf"(?=[\d+(])(?<![\p{{L}}\p{{N}}])(?<!\d[.\-])(?!{ORDINARY})(?:\+\d{{1,3}}[ \-.]?)?(?:\(\d{{2,5}}\)[ \-.]?)?"
          rf"\d(?:(?:[ \-.](?!{DATE}|(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\d|\.\d)))?\d){{6,18}}(?![\p{{L}}\p{{N}}])")
# The country of a telephone number: codes of one and two digits are listed, all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
# Forms of address, by the gender they tell.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Mademoiselle|Señora|Señorita|Sra|Doña|Госпожа|Κυρία"
MALE_TITLES = "Mr|Herrn|Herr|Monsieur|Señor|Sr|Don|Господин|Κύριος"
TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof)"
# A name runs over all its capitalised words, initials and particles; a genitive s stays outside.
TAIL = r"(?:['’\-](?!s\b)[\p{L}\p{M}]+)"
PARTICLES = r"(?:(?:von|vom|van|der|den|dem|de|del|della|di|da|do|dos|das|du|la|le|los|zu|zum|zur|ter|ten|af|av|bin|ibn|al|el|y) )"
PART = rf"(?:\p{{Lu}}(?:[\p{{L}}\p{{M}}]+{TAIL}*|{TAIL}+)|\p{{Lu}}\.(?= {PARTICLES}{{0,3}}\p{{Lu}}))"
NAME = (rf"(?=[\p{{Lu}}vdlztabe])(?<=\b{TITLE}\.? )(?!{TITLE}\b){PARTICLES}{{0,3}}{PART}(?: {PARTICLES}{{0,3}}{PART})*")
ENTITY = "|".join((EMAIL, ADDRESS, NUMBER, NAME))

# Months that are names as well: before a number they are months.
MONTH = r"(?:April|May|June|August|Avril|Abril|Mai|Juni) \d"

# Given names by script and gender.
GIVEN = {
    "latin": {"f": "Anna Clara Elena Eva Julia Laura Lena Maria Nina Sara Sofia Vera".split(),
              "m": "Adam Bruno David Felix Hugo Leon Lucas Martin Oscar Paul Simon Victor".split()},
    "cyrillic": {"f": "Анна Вера Елена Ирина Мария Нина Ольга София".split(),
                 "m": "Антон Борис Виктор Иван Максим Олег Павел Роман".split()},
    "greek": {"f": "Άννα Ελένη Ειρήνη Μαρία Σοφία Χριστίνα".split(),
              "m": "Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Στέφανος".split()},
}
# Made-up words are written in syllables of two letters, so different syllables give different words.
SYLLABLES = {
    "latin": [a + b for a in "bcdfghjklmnpqrstvwxz" for b in "aeiou"],
    "cyrillic": [a + b for a in "бвгджзклмнпрстфхцчшщ" for b in "аеиоу"],
    "greek": [a + b for a in "βγδζθκλμνξπρστφχψ" for b in "αεηιου"],
}
# Female forms of address just before a name; the entity alone does not tell.
FEMALE = rf"\b(?:{FEMALE_TITLES})\.? (?:(?:Dr|Prof)\.? )*$"


def _hash(key: str, *parts: Column) -> Column:
    return F.xxhash64(F.lit(key), *parts)


def _then(halves: Column, turn: int, step: Callable[[Column, int], Column]) -> Column:
    """One step on both halves, which it gets as values: the expression does not grow with every use of them."""
    return F.get(F.transform(F.array(halves), lambda h: step(h, turn)), F.lit(0))


def permuted(digits: Column, key: str) -> Column:
    """A keyed permutation of the digit strings of each length from 2 to 36."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half)

    def added(value: Column, other: Column, turn: int) -> Column:
        room = F.pow(F.lit(10.0), F.length(value)).cast("long")
        return F.lpad(F.pmod(value.cast("long") + F.pmod(_hash(key, F.lit(turn), other), room), room).cast("string"),
                      F.length(value), "0")

    halves = F.struct(left.alias("l"), right.alias("r"))
    for turn in range(0, ROUNDS, 2):
        halves = _then(halves, turn, lambda h, t: F.struct(added(h["l"], h["r"], t).alias("l"), h["r"].alias("r")))
        halves = _then(halves, turn + 1, lambda h, t: F.struct(h["l"].alias("l"), added(h["r"], h["l"], t).alias("r")))
    return F.concat(halves["l"], halves["r"])


def _refilled(entity: Column, digits: Column) -> Column:
    """The entity with its digits replaced one by one; everything between them stays."""
    return F.array_join(F.transform(
        F.split(entity, ""),
        lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(
            digits, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"\D", "")) + 1, F.lit(1))).otherwise(c)),
        "")


def _address(entity: Column, key: str) -> Column:
    """Another internet address: a permutation of all addresses by two halves of 16 bits."""
    parts = F.transform(F.split(entity, r"\."), lambda p: p.cast("long"))
    halves = F.struct((F.get(parts, F.lit(0)) * 256 + F.get(parts, F.lit(1))).alias("l"),
                      (F.get(parts, F.lit(2)) * 256 + F.get(parts, F.lit(3))).alias("r"))

    def mixed(h: Column, turn: int) -> Column:
        moved = F.pmod(h["l"] + F.pmod(_hash(key, F.lit(turn), h["r"]), F.lit(65536)), F.lit(65536))
        return F.struct(h["r"].alias("l"), moved.alias("r"))

    for turn in range(ROUNDS):
        halves = _then(halves, turn, mixed)
    return F.concat_ws(".", *[part.cast("int").cast("string") for half in (halves["l"], halves["r"])
                              for part in (F.floor(half / 256), F.pmod(half, F.lit(256)))])


def _word(seed: Column, script: str, n: int) -> Column:
    """A word of up to nine syllables, different for different seeds but for about one pair in 100**n."""
    table = SYLLABLES[script]
    syllables, rest = F.array(*map(F.lit, table)), F.shiftrightunsigned(seed, 1)
    return F.concat(*[F.get(syllables, F.pmod(F.call_function("div", rest, F.lit(len(table) ** i)), F.lit(len(table))).cast("int"))
                      for i in range(n)])


def _by_script(word: Column, make: Callable[[str], Column]) -> Column:
    return (F.when(word.rlike(r"\p{IsCyrillic}"), make("cyrillic"))
            .when(word.rlike(r"\p{IsGreek}"), make("greek")).otherwise(make("latin")))


def _surname(word: Column, key: str) -> Column:
    return _by_script(word, lambda script: F.initcap(_word(_hash(key, word), script, 8)))


def _slot(word: Column, key: str) -> Column:
    """The place of a given name's surrogate in the lists of its script, which are equally long for both genders."""
    return _by_script(word, lambda script: F.pmod(_hash(key, word), F.lit(len(GIVEN[script]["f"]))).cast("int"))


def _given(word: Column, female: Column, key: str, owners: list[str]) -> Column:
    """A listed given name for its one owner; others that fall on it have a made-up second part."""
    def listed(script: str) -> Column:
        f, m = (F.array(*map(F.lit, GIVEN[script][gender])) for gender in "fm")
        return F.get(F.when(female, f).otherwise(m), _slot(word, key))
    name = _by_script(word, listed)
    return F.when(word.isin(owners), name).otherwise(F.concat_ws("-", name, _surname(word, key)))


def _is_name(entity: Column) -> Column:
    return ~entity.rlike(r"[@\d]")


def _people(entities: Column, parts: Column, key: str, owners: list[str]) -> Column:
    """Every capitalised word of a text's names with its surrogate; ``parts`` are the stretches before the names."""
    def of_name(entity: Column, i: Column) -> Column:
        words = F.filter(F.split(entity, " "), lambda w: w.rlike(r"^\p{Lu}[^.]"))
        female = F.get(parts, i).rlike(FEMALE)
        return F.transform(words, lambda w, j: F.struct(w.alias("word"), F.when(
            j == F.size(words) - 1, _surname(w, key)).otherwise(_given(w, female, key, owners)).alias("other")))
    return F.flatten(F.transform(entities, lambda e, i: F.when(_is_name(e), of_name(e, i)).otherwise(
        F.array().cast("array<struct<word:string,other:string>>"))))


def _renamed(name: Column, people: Column) -> Column:
    """The name with every word replaced; particles stay, initials are all the same."""
    return F.array_join(F.transform(F.split(name, " "), lambda w: F.when(w.rlike(r"^\p{Lu}\.$"), F.lit("N.")).otherwise(
        F.coalesce(F.get(F.filter(people, lambda p: p["word"] == w), F.lit(0))["other"], w))), " ")


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity; of names, that of a surname."""
    digits = F.regexp_replace(entity, r"\D", "")
    country = F.regexp_extract(entity, COUNTRY, 0)
    rest = F.substring(entity, F.length(country) + 1, F.length(entity))
    number = F.concat(country, _refilled(rest, permuted(F.regexp_replace(rest, r"\D", ""), key)))
    mail = F.concat(_word(_hash(key, F.lower(entity)), "latin", 9), F.lit("@example.net"))
    valid = F.forall(F.split(entity, r"\."), lambda p: p.cast("int") < 256)
    return (F.when(entity.contains("@"), mail)
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.when(valid, _address(entity, key)).otherwise(
                _refilled(entity, permuted(digits, key))))
            .when(entity.rlike(r"\d"), number).otherwise(_surname(entity, key)))


def _marked(docs: DataFrame) -> Column:
    """Entities of a text in order."""
    return F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))


def free_key(docs: DataFrame, key: str) -> tuple[str, list[str]]:
    """The key's first round under which different entities of the corpus have different surrogates.

    With it comes the one owner of each listed given name.
    """
    found = docs.where(F.col("text").rlike(r"@|\d{4}|\d\.\d|\. \p{Lu}|\w \p{Lu}")).select(
        F.explode(_marked(docs)).alias("entity"))
    # Mail addresses are the same in any case, and of a name every word is drawn by itself.
    words = F.filter(F.split("entity", " "), lambda w: w.rlike(r"^\p{Lu}[^.]"))
    same = F.when(F.col("entity").contains("@"), F.array(F.lower("entity"))).when(
        _is_name(F.col("entity")), words).otherwise(F.array("entity"))
    entities = found.select(F.posexplode(same).alias("at", "entity"), F.size(same).alias("n")).select(
        "entity", (F.col("at") < F.col("n") - 1).alias("given")).distinct().checkpoint()
    for turn in range(MOST_TRIES):
        tried = f"{key}/{turn}"
        twice = (entities.select("entity").distinct().select(surrogate(F.col("entity"), tried).alias("surrogate"))
                 .groupBy("surrogate").count().where("count > 1"))
        if twice.isEmpty():
            script = _by_script(F.col("entity"), F.lit)
            owners = entities.where("given").groupBy(script, _slot(F.col("entity"), tried)).agg(F.min("entity").alias("owner"))
            return tried, [row["owner"] for row in owners.collect()]  # one row for each listed name
    raise ValueError(f"surrogates collide under {MOST_TRIES} rounds of the key")


def replace(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and n_entities for every document.

    Whole texts are read.  A name found by its form of address is replaced wherever the document has it, also in part.
    A null text stays null and has no entities.  Repeated rows keep a row each; other columns are ignored.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    key, owners = free_key(own, key)
    split = own.select("doc_id", "text", computed_once(_marked(own)).alias("entities"))
    named = F.exists("entities", _is_name)
    split = split.select("*", computed_once(F.when(named, _people(
        F.col("entities"), F.split("text", ENTITY, -1), key, owners))).alias("people"))
    words = F.concat(F.lit("(?:"), F.array_join(F.array_distinct("people.word"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    mention = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\p{{N}}])(?!{MONTH})"), words, F.lit("(?: "), words, F.lit(")*"))
    split = split.select("doc_id", "text", "people", computed_once(F.when(F.col("people").isNull(), F.col("entities")).otherwise(
        F.regexp_extract_all("text", mention, F.lit(0)))).alias("entities"), mention.alias("mention"))

    # Every stretch between entities is followed by the surrogate of the next one.
    def joined(parts: Column, other: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(parts, lambda part, i: F.when(
            i < F.size("entities"), F.concat(part, other(F.get("entities", i)))).otherwise(part)), "")

    plain = joined(F.split("text", ENTITY, -1), lambda e: surrogate(e, key))
    renamed = joined(F.split("text", F.col("mention"), -1), lambda e: F.when(
        _is_name(e), _renamed(e, F.col("people"))).otherwise(surrogate(e, key)))
    text = F.when(F.col("people").isNotNull(), renamed).when(F.size("entities") > 0, plain).otherwise(F.col("text"))
    return split.select("doc_id", text.alias("text"), F.greatest(F.size("entities"), F.lit(0)).alias("n_entities"))
