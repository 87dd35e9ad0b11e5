"""Surrogates for personal data and secrets, in DataFrame functions only.

Detected entities are replaced, not blanked: each letter or digit becomes
another of its own kind (digit, vowel or consonant of the same script and
case), chosen by a keyed hash of the entity.  Layout, script, and the endings
of names, which carry gender, stay.  The same entity gets the same surrogate
everywhere, however it is written; a check over the whole corpus gives a new
surrogate where two entities would share one, or where a surrogate is itself
an entity of the corpus.  Every word of a name has one surrogate, so a person
keeps one name where the same text repeats the whole name or a part of it.
Where surrogates of that form run out, endings change too, and then surrogates
grow longer than the entity.

Patterns repeat single characters or possessively, so that entities of any
length are matched whole without deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.decontamination import text_key
from pricelake.llm.shared import free_names
from pricelake.session import cut_lineage

_PASSWORD = r"(?<=[=:\s\"'])(?<=(?i:password|passwd|passwort|pwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)(?!(?i:null|none|true|false)\b)"
# Country codes, and a phone number's digits with what may stand between them.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_NEXT = r"(?:[ \u00A0()./-]{0,3}\d)"
_PHONES = [
    # International: North America, France and Spain have numbers of one length.
    rf"(?<![\w+])(?:\+|00)(?:1{_NEXT}{{10}}|3[34](?: ?\(0\))?{_NEXT}{{9}}|[1-9]{_NEXT}{{7,14}})(?!\d)",
    r"(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # National with a leading zero: in pairs, or an area code and one or two groups.
    r"(?<![\w.,+-])0[1-9](?<gap>[ .-])\d{2}(?:\k<gap>\d{2}){3}(?![\w-]|[.,]\d)",
    r"(?<![\w.,+-])\(?0[1-9]\d{1,3}\)?[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,4})(?![\w-]|[.,]\d)",
    # Ungrouped.  Ten digits that begin with 1 are mostly times.
    r"(?<![\w.,+$€£-])(?:1?[2-9]\d{9}|0[1-9]\d{8,9})(?![\w-]|[.,]\d)",
]
_CARD = r"(?:\d{4}(?<c>[ -]?)\d{4}\k<c>\d{4}\k<c>\d{4}|3[47]\d{2}(?<d>[ -]?)\d{6}\k<d>\d{5})"
# A date after a word for birth.
_BORN = r"(?=\d)(?<=\b(?i:born|birth|geboren|née|né|nacido|nacida)(?i: on| am| le| el){0,1}[: ]{1,2})"
_DATE = r"\d{1,2}[./-]\d{1,2}[./-](?:\d{4}|\d{2})|\d{4}-\d{2}-\d{2}|\d{1,2}(?:st|nd|rd|th|\.)? \p{L}{3,12} \d{4}"
# House number and name of a street; what says that it is one stays.
_STREETS = [
    r"(?<![\p{L}\p{N}.,-])\d{1,5}[a-z]?(?: \p{Lu}[\p{L}'’-]{1,40}){1,3}(?= (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Court|Square)\b)",
    r"(?<![\p{L}\p{N}])\p{Lu}\p{L}{2,40}(?=(?:straße|strasse|gasse|allee|platz|weg) \d{1,4}\b)",
    r"(?=\p{Lu})(?<=\d,? (?:rue|avenue|boulevard|place) (?:de |du |des |de la ){0,1})\p{Lu}[\p{L}'’-]{1,40}(?: \p{Lu}[\p{L}'’-]{1,40}){0,2}",
    r"(?=\p{Lu})(?<=\b(?i:calle|avenida|plaza|paseo) (?:de |del |de la ){0,1})\p{Lu}[\p{L}'’-]{1,40}(?: \p{Lu}[\p{L}'’-]{1,40}){0,2}(?=,? \d{1,4}\b)",
]
# Kinds of entities with their patterns, in order of precedence.  Whatever
# follows a password key is one, other secrets have at least 12 characters.
ENTITIES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "password": _PASSWORD + r"(?:(?<=\")[^\"\n]*[\p{L}\p{N}](?=[^\"\n\p{L}\p{N}]*+\")|[^\s\"',;&<>]*[\p{L}\p{N}])",
    "secret": r"(?<=[=:\s\"'])(?<=(?i:secret|token|apikey|key)\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9+/_-]{12,}",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": rf"(?<![\d.-]){_CARD}(?![\d-])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "birth": rf"{_BORN}(?:{_DATE})(?!\d)",
    "street": "|".join(_STREETS),
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": "|".join(_PHONES),
}
# A name is recognised by the title before it, which stays, as do initials and
# particles, or by a common given name that it begins with.
_TITLE = r"(?<![\p{L}\p{N}])(?:Mr|Mrs|Ms|Dr|Mme|Herr|Frau|Señor|Señora|Г-н|Г-жа)\.?\s"
_NAME_WORD = r"\p{Lu}(?:\p{L}++|['’]\p{Lu}\p{L}++)(?:['’-]\p{Lu}\p{L}++)*+"
_BETWEEN_NAMES = r"(?:\p{Lu}\. ?|(?:von|van|de|der|den|la|del|du|di|da|zu) )*+"
_NAME = rf"{_TITLE}{_BETWEEN_NAMES}({_NAME_WORD}(?: {_BETWEEN_NAMES}{_NAME_WORD}){{0,2}})"
GIVEN_NAMES = """
    Alejandro Alexander Alice Amélie Ana Andrea Andreas Andrew Angela Anna Anne Antoine Antonio Barbara Beatriz Benjamin
    Camille Carlos Carmen Caroline Catherine Charles Charlotte Chloé Christian Christine Claire Claudia Daniel David Diego
    Dmitri Eduardo Elena Elisabeth Elizabeth Emily Emma Eva Fernando Florian Francisco François Françoise Friedrich Gabriel
    Giulia Günter Hannah Hans Heinrich Helen Helga Henri Isabel Ivan James Jan Javier Jean Jennifer Jessica Joachim Johannes
    John Jorge Joseph José Juan Julia Julien Jürgen Karen Karin Katharina Kevin Klaus Laura Linda Lisa Louis Lucía Luis Lukas
    Léa Manon Manuel Marco Maria Marie Markus Martin María Mary Matthew Matthias Michael Michel Miguel Monika Natalia Nathalie
    Nicolas Nicole Olga Oliver Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rafael Richard Robert Rosa Sabine Sandra
    Sarah Sebastian Sergei Sofia Sophie Stefan Stephen Steven Susan Susanne Thomas Ursula Werner William Wolfgang Yves
""".split()
_GIVEN = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])((?:{'|'.join(GIVEN_NAMES)})(?![\p{{L}}\p{{N}}])(?: {_BETWEEN_NAMES}{_NAME_WORD})?)"
# Characters that stand in for each other.
_HEX = ["0123456789", "abcdef", "ABCDEF"]
_KINDS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöüéèêëáàâíìîóòôúùû",
          "ÄÖÜÉÈÊËÁÀÂÍÌÎÓÒÔÚÙÛ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ"]
# Letters of other scripts and with other accents become plain ones.
_OTHERS = {r"\p{Lu}": "BCDFGHJKLMNPQRSTVWXYZ", r"[\p{L}\p{N}]": "bcdfghjklmnpqrstvwxyz"}
# Draws that keep the endings of names, and draws that keep the length.
_DRAWS_WITH_ENDING = 3
_DRAWS_OF_LENGTH = 5
_ANY = "(?:" + "|".join(ENTITIES.values()) + ")"
# Texts without any of these hold no entity; the scan for them is cheap.
_HINT = r"[0-9@=]|(?i:passw|pwd|secret|token|key)"


def _kind(entity: Column, named: Column) -> Column:
    """The kind of an extracted entity: a word of a name, or what its shape says."""
    shape = lambda p: entity.rlike(f"^(?:{p})$")
    return (
        F.when(named, "name").when(shape(ENTITIES["email"]), "email").when(shape(_DATE), "birth")
        .when(shape(r"\d{1,3}(?:\.\d{1,3}){3}"), "address")
        .when(shape(_CARD), "card")
        .when(shape(r"\d{3}-\d{2}-\d{4}"), "social")
        .when(shape(ENTITIES["phone"]), "phone")
        .when(shape(r"[0-9a-f]+|[0-9A-F]+"), "hex")
        .otherwise("secret")
    )


def _canonical(kind: Column, entity: Column) -> Column:
    """What different spellings of an entity have in common."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    dialled = F.regexp_replace(entity, "[^0-9+]", "")
    # Phone numbers are the same with a country code, a leading zero or neither.
    national = F.regexp_replace(dialled, rf"^(?:(?:\+|00){_COUNTRY}0?|1(?=\d{{10}}$)|0)(?=\d{{4}})", "")
    return (
        F.when(kind == "phone", national).when(kind.isin("card", "social"), digits)
        .when(kind == "email", F.lower(entity)).otherwise(entity)
    )


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is planned and computed once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _surrogate(kind: Column, entity: Column, canonical: Column, key: str, salt: Column) -> Column:
    """The surrogate of an entity as it is written, for the given salt."""
    lengths = F.struct(F.length(entity).alias("size"), (F.length(F.substring_index(entity, ".", -1)) + 1).alias("top"))
    return _let(lengths, lambda n: _drawn(kind, entity, canonical, key, salt, n["size"], n["top"]))


def _drawn(kind: Column, entity: Column, canonical: Column, key: str, salt: Column, size: Column, top: Column) -> Column:
    ending = F.when(salt < _DRAWS_WITH_ENDING, F.least(F.lit(2), size - 2)).otherwise(0)
    more = salt - (_DRAWS_OF_LENGTH - 1)  # characters to add, if positive
    # Numbers that are written in several ways are counted without their layout;
    # they are short.  All others are as long as they like, and are counted as they are.
    grouped = kind.isin("phone", "card", "social")

    def replaced(stream: Column, letter: Column, i: Column) -> Column:
        alike = lambda kinds: F.coalesce(
            *[F.when(F.instr(F.lit(c), letter) > 0, F.lit(c)) for c in kinds],
            *[F.when(letter.rlike(p), F.lit(c)) for p, c in _OTHERS.items()], letter)
        digits_left = F.length(F.regexp_replace(F.substring(entity, i + 1, size), r"[^\p{L}\p{N}]", ""))

        def drawn(place: Column) -> Column:
            stays = ((kind == "phone") & (place > F.length(canonical))) | ((kind == "name") & (place <= ending)) | (
                (kind == "email") & (place <= top))
            choice = F.when(stays, letter).when(kind == "hex", alike(_HEX)).otherwise(alike(_KINDS))
            return _let(choice, lambda c: F.substring(c, F.pmod(F.xxhash64(stream, place), F.length(c)).cast("int") + 1, F.lit(1)))

        return _let(F.when(grouped, digits_left).otherwise(size - i), drawn)

    def whole(stream: Column) -> Column:
        octets = F.concat_ws(".", *[(F.pmod(F.xxhash64(stream, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])
        letters = F.left(F.translate(stream, "0123456789", "ghiklmnors"), more)
        digits = F.left(F.translate(stream, "abcdef", "012345"), more)
        return _let(F.array_join(F.transform(F.split(entity, ""), lambda c, i: replaced(stream, c, i)), ""), lambda drawn: (
            F.when(kind == "address", octets).when(kind == "card", _with_check_digit(drawn)).when(kind == "birth", _other_date(entity, stream))
            .when(kind == "email", F.concat(letters, drawn)).when(kind == "name", F.concat(drawn, letters))
            .otherwise(F.concat(drawn, digits))))

    return _let(F.sha2(F.concat_ws("\x1f", F.lit(key), salt.cast("string"), kind, canonical), 256), whole)


def _other_date(date: Column, stream: Column) -> Column:
    """The date in another year and mostly on another day, written alike."""
    year = r"(?<=\b(?:19|20))\d{2}\b|(?<=^\d{1,2}[./-]\d{1,2}[./-])\d{2}$"
    later = F.regexp_extract(date, year, 0).cast("int") + 1 + F.pmod(F.xxhash64(stream), F.lit(98))
    moved = F.regexp_replace(date, F.lit(year), F.lpad(F.pmod(later, F.lit(100)).cast("string"), 2, "0"))
    digit = (F.pmod(F.xxhash64(stream, F.lit(1)), F.lit(8)) + 1).cast("string")
    # A day's last digit, where every month has the day that comes out.
    return F.regexp_replace(moved, F.lit(r"^(?<=^|^[12])\d(?!\d)|(?<=^[012])\d(?!\d)|(?<=^\d{4}-\d{2}-[012])\d$"), digit)


def _valid_card(number: Column) -> Column:
    """Whether a card number's last digit is its check digit."""
    return _with_check_digit(number) == number


def _with_check_digit(card: Column) -> Column:
    """A card number whose last digit makes it valid (Luhn)."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    total = _let(F.regexp_replace(card, "[^0-9]", ""), lambda digits: F.aggregate(
        F.transform(F.sequence(F.lit(1), F.length(digits) - 1), lambda i: doubled(F.substring(digits, -i - 1, F.lit(1)).cast("int"), i)),
        F.lit(0), lambda a, x: a + x))
    return F.concat(F.left(card, F.length(card) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def surrogate_salts(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, salt) giving every entity a surrogate of its own.

    A round draws surrogates for the entities that have none yet and rejects
    those that hold the entity itself or equal an entity of the corpus, a
    surrogate given before, or that of a smaller entity in the same round.
    Rejected ones draw again, from more and more forms, until none is left.
    """
    waiting = entities.select("kind", "canonical").distinct()
    # Many people share a date of birth, so these need no surrogates of their own.
    dates = waiting.where("kind = 'birth'").select("kind", "canonical", F.lit(0).alias("salt"))
    known = cut_lineage(waiting.where("kind <> 'birth'").select("kind", F.col("canonical").alias("drawn")))
    waiting, given, salt = known.withColumnRenamed("drawn", "canonical"), None, 0
    while True:
        drawn = _surrogate(F.col("kind"), F.col("canonical"), F.col("canonical"), key, F.lit(salt))
        drawn = _let(drawn, lambda d: F.when(~F.contains(d, F.col("canonical")), d))
        tried = waiting.select("kind", "canonical", drawn.alias("drawn"))
        first = tried.join(known, ["kind", "drawn"], "left_anti").where("drawn IS NOT NULL").groupBy("kind", "drawn").agg(F.min("canonical").alias("canonical"))
        accepted = cut_lineage(first.withColumn("salt", F.lit(salt)))
        given = accepted if given is None else given.unionByName(accepted)
        known = known.unionByName(accepted.select("kind", "drawn"))
        waiting = cut_lineage(waiting.join(accepted, ["kind", "canonical"], "left_anti"))
        salt += 1
        if waiting.isEmpty():
            return given.select("kind", "canonical", "salt").unionByName(dates)


def _with_names(names: Column) -> Column:
    """The pattern of all entities, and of the given words of names standing alone or in a row.

    A genitive s may follow.  A word that begins an email address is left to it.
    """
    word = F.concat(F.lit("(?:"), F.array_join(names, "|"), F.lit(r")(?=s?(?![\p{L}\p{N}]))"))
    return F.when(F.size(names) == 0, F.lit(_ANY)).otherwise(F.concat(
        F.lit(_ANY + r"|(?<![\p{L}\p{N}])"), word, F.lit(r"(?: (?![\w.%+-]++@)"), word, F.lit(")*+")))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_entities") -> DataFrame:
    """``docs`` with every detected entity of ``text_col`` replaced by its surrogate.

    ``key`` is the secret that surrogates depend on.  ``count_col`` (None:
    left out) counts the replaced places.  Texts without entities, null and
    empty ones stay as they are, as do card-like numbers with a wrong check
    digit; entities may be of any length.  All other columns are kept,
    whatever their names.  An empty table gives an empty result.
    """
    text = F.col(text_col)
    none = F.array().cast("array<string>")
    found = F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).otherwise(none)
    titled = F.when(text.rlike(_TITLE), F.regexp_extract_all(text, F.lit(_NAME), F.lit(1))).otherwise(none)
    called = F.regexp_extract_all(text, F.lit(_GIVEN), F.lit(1))
    names = F.filter(F.flatten(F.transform(F.concat(titled, called), lambda n: F.split(n, " "))), lambda w: w.rlike(f"^{_NAME_WORD}$"))
    marked = lambda values, named: F.transform(F.array_distinct(values), lambda e: F.struct(e.alias("entity"), F.lit(named).alias("named")))
    per_text = docs.select(*text_key(text), F.inline(F.concat(marked(found, False), marked(names, True))))
    per_text = cut_lineage(per_text.groupBy("k1", "k2", "entity").agg(F.max("named").alias("named")))
    entities = per_text.groupBy("entity").agg(F.max("named").alias("named")).select(
        "entity", _kind(F.col("entity"), F.col("named")).alias("kind"))
    entities = entities.where(F.when(F.col("kind") == "card", _valid_card(F.col("entity"))).otherwise(True))
    entities = cut_lineage(entities.withColumn("canonical", _canonical(F.col("kind"), F.col("entity"))))
    salts = surrogate_salts(entities, key)
    table = cut_lineage(entities.join(salts, ["kind", "canonical"]).select(
        "entity", _surrogate(F.col("kind"), F.col("entity"), F.col("canonical"), key, F.col("salt")).alias("surrogate")))
    k1, k2, t1, t2, surrogates, named = free_names(docs, 6)
    # Stored first, so that a text with very many copies can be split in the join.
    by_text = cut_lineage(per_text.join(table, "entity").groupBy(F.col("k1").alias(t1), F.col("k2").alias(t2)).agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias(surrogates),
        # Longer words come before those they begin with.
        F.sort_array(F.collect_list(F.when(F.col("named"), F.col("entity"))), asc=False).alias(named)))

    joined = docs.withColumns(dict(zip((k1, k2), text_key(text)))).join(
        by_text.hint("merge"), (F.col(k1) == F.col(t1)) & (F.col(k2) == F.col(t2)), "left")
    pattern = _with_names(F.col(named))
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    surrogate = lambda e: F.element_at(surrogates, e)
    instead = F.transform(found, lambda e: F.coalesce(
        surrogate(e), F.array_join(F.transform(F.split(e, " "), lambda w: F.coalesce(surrogate(w), w)), " ")))
    rebuilt = F.array_join(F.flatten(F.zip_with(between, instead, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    out = {text_col: F.when(F.col(surrogates).isNull(), text).otherwise(rebuilt)}
    if count_col:
        changed = F.size(F.filter(F.arrays_zip(found.alias("a"), instead.alias("b")), lambda x: x["a"] != x["b"]))
        out = {count_col: F.when(F.col(surrogates).isNull(), 0).otherwise(changed).cast("long")} | out
    keep = [c for c in docs.columns if c not in out]
    return joined.select(*[c if c in keep else out[c].alias(c) for c in docs.columns],
                         *[v.alias(k) for k, v in out.items() if k not in docs.columns])
