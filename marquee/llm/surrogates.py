"""Personal data replaced by surrogates of the same kind.

Found are e-mail addresses, IP addresses, hexadecimal secrets and keys of common
services, payment card and phone numbers, and people's names. A name runs over
the capitalised words after a title or a common given name, and its words are
then replaced wherever they stand in the same text. An entity has the same
surrogate wherever it occurs and however it is written: case, spacing and
punctuation follow the original. Surrogates depend on a secret key. They are
checked against each other and against all entities found, so different people
never become one and none turns into another.

Everything is a Spark column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.names import GIVEN_NAMES, ORDINARY, PARTICLES, TITLES
from marquee.llm.staging import staged

#: Parts that surrogate surnames are made of.
SYLLABLES = {
    "latin": ["bar", "den", "fol", "gar", "hol", "kem", "lun", "mer", "nor", "pel", "ros", "sten", "tor", "ver", "wick", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дем", "зар", "кол", "лун", "мир", "нов", "пет", "рад", "сок", "тур", "фед", "хар", "чер"],
}
_LETTERS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]

_KEY_STARTS = "|".join([
    "A[KS]IA", "AIza", "gh[oprsu]_", "github_pat_", "glpat-", "hf_", "npm_", "xox[abeoprs]-", "[prs]k_(?:live|test)_", "sk-", r"SG\.", r"eyJ",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
])
_KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\p{N}])",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "key": (
        r"(?:-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++"
        r"|(?:A[KS]IA[A-Z0-9]{16}|AIza[\w-]{35}|gh[oprsu]_\w{36,}+|github_pat_\w{22,}+|glpat-[\w-]{20,}+|hf_\w{30,}+|npm_\w{36}|xox[abeoprs]-[\w-]{10,}+"
        r"|[prs]k_(?:live|test)_\w{16,}+|sk-[\w-]{20,}+|SG\.[\w-]{16,}+\.[\w-]{16,}+|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+"
        # Any other long run that mixes digits, capitals and small letters.
        r"|(?=[A-Za-z]*+\d)(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])(?:[A-Za-z0-9]{32,}+|[A-Za-z0-9+/]{40}(?![+/=])))(?![\p{L}\p{N}]))"
    ),
    "card": r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "phone": (
        r"(?<![\p{L}\p{N}+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}"
        r"|(?<!\d[.,])(?:(?:\+|00)[1-9](?:[ .()/-]{0,3}\d){7,13}"  # with the country
        r"|[2-9]\d\d[2-9]\d{6}"
        r"|(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))\(?0[1-9](?:[ .()/-]{0,3}\d){7,10}"  # from 0 on, but no date
        r"|[6-9]\d\d(?:[ .-]?\d{3}){2}(?![ .]\d{3})|[6-9]\d\d(?:[ .-]\d\d){3}|9\d[ .-]\d{3}(?:[ .-]\d\d){2}))(?![\p{L}\p{N}])"
    ),
}
_COUNTRY = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0)"


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, in branches by their first letter."""
    firsts = dict.fromkeys(w[0] for w in words)
    return "|".join(f"{a}(?:{'|'.join(w[1:] for w in sorted(words, reverse=True) if w[0] == a)})" for a in firsts)


_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)*+"
_NEXT = rf"\h(?:\p{{Lu}}\.\h?)*+(?:(?:{'|'.join(PARTICLES)})\h)*+(?!(?:{'|'.join(ORDINARY)})(?!\p{{L}})){_NAME}"
_given = _any_of([name for names in GIVEN_NAMES.values() for name in names])
#: A title or given name and the words that belong to it.
PEOPLE = rf"(?<![\p{{L}}\p{{N}}])(?:(?:{_any_of(TITLES)}|M(?=\.))\.?(?:\h(?:{_any_of(TITLES)})\.?(?!\p{{L}}))*+(?:{_NEXT}){{1,5}}+|(?=\p{{Lu}})(?:{_given})(?:-\p{{Lu}}\p{{L}}++)?(?:{_NEXT}){{1,3}}+)"
#: All of them start where a word or number does, which rules out most places at once.
_NUMBERS = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_KINDS.values())}"
PATTERN = rf"{_NUMBERS})|{PEOPLE}"


def pattern_of(text: Column) -> Column:
    """The pattern of all that is to be replaced in a text, one word of a name at a time."""
    people = F.array_join(F.regexp_extract_all(text, F.lit(PEOPLE), F.lit(0)), "\n")
    words = F.regexp_extract_all(people, F.lit(rf"(?<![\p{{L}}'’-]){_NAME}"), F.lit(0))
    words = F.sort_array(F.array_except(words, F.array(*map(F.lit, TITLES))), asc=False)  # longer ones before their beginnings
    # The last choice never matches; it stands for texts without names.
    return F.concat(F.lit(f"{_NUMBERS}|(?:"), F.array_join(F.concat(words, F.array(F.lit("(?!)"))), "|"), F.lit(r")(?![\p{L}\p{N}]))"))


def kind_of(found: Column) -> Column:
    """What an occurrence is; for given names also whose."""
    kind = F.when(found.contains("@"), "email")
    for name in ("address", "secret", "key", "card", "phone"):
        kind = kind.when(found.rlike(f"^(?:{_KINDS[name]})$"), name)
    for name, names in GIVEN_NAMES.items():
        kind = kind.when(found.isin(names), name)
    return kind.when(found.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def entity_of(kind: Column, found: Column) -> Column:
    """What all ways to write an entity have in common.

    Phone numbers get their country where its absence tells it: ten digits
    from 2 on are North American, nine from 6 on Spanish.
    """
    phone = F.regexp_replace(F.regexp_replace(found, r"[^\d+]", ""), r"^(?:00|(?=1\d{10}$))", "+")
    phone = F.regexp_replace(F.regexp_replace(phone, r"^(?=[2-9]\d{9}$)", "+1"), r"^(?=[6-9]\d{8}$)", "+34")
    return F.when(kind == "card", F.regexp_replace(found, r"\D", "")).when(kind == "phone", phone).when(
        kind.isin("email", "secret"), F.lower(found)).otherwise(found)


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("\n", *[F.lit(p) if isinstance(p, str) else p for p in parts]), 512)


def _number(digest: Column, place: Column | int, below: int) -> Column:
    """A number drawn from a digest, at any of 62 places."""
    at = (F.lit(place) if isinstance(place, int) else F.pmod(place, F.lit(62))) * 2 + 1
    return F.pmod(F.conv(F.substr(digest, at, F.lit(4)), 16, 10).cast("int"), F.lit(below))


def _redrawn(text: Column, digest: Column) -> Column:
    """Every letter and digit drawn anew, letters from their own alphabet and in their case."""

    def draw(char: Column, place: Column) -> Column:
        new = F.when(char.rlike(r"^\d$"), _number(digest, place, 10).cast("string"))
        for letters in reversed(_LETTERS):
            own = char.rlike(r"^\p{IsCyrillic}$") if letters == _LETTERS[1] else char.rlike(r"^\p{L}$")
            new = new.when(own, F.substr(F.lit(letters), _number(digest, place, len(letters)) + 1, F.lit(1)))
        return F.when(char != F.lower(char), F.upper(new)).otherwise(new.otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _luhn(number: Column) -> Column:
    """The check sum of a card number, 0 if it is valid."""
    digits = F.transform(F.reverse(F.split(number, "")), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10


def surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """The surrogate that an entity gets at its ``attempt``-th try, written plainly."""
    digest = _digest(key, str(attempt), kind, entity)
    domain = F.regexp_extract(entity, r"@(.*)\.[^.]*$", 1)
    email = F.concat(_redrawn(F.substring_index(entity, "@", 1), digest), F.lit("@"), _redrawn(domain, _digest(key, "domain", domain)), F.lit(".example"))
    address = F.concat_ws(".", *[(_number(digest, 4 * k, 254) + 1).cast("string") for k in range(4)])
    secret = F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), lambda i: F.substr(digest, F.pmod(i - 1, F.lit(128)) + 1, F.lit(1))), "")
    drawn = _redrawn(entity, digest)
    body = F.concat(F.substr(entity, F.lit(1), F.lit(1)), F.substr(drawn, F.lit(2), F.length(entity) - 2))
    # The last digit makes the number as valid, or as invalid, as the original.
    last = F.pmod(10 - _luhn(F.concat(body, F.lit("0"))) + F.when(_luhn(entity) == 0, 0).otherwise(1 + _number(digest, 61, 9)), F.lit(10))
    country = F.regexp_extract(entity, _COUNTRY, 0)
    phone = F.concat(country, (_number(digest, 60, 8) + 2).cast("string"), F.substr(drawn, F.length(country) + 2))
    start = F.regexp_extract(entity, f"^(?:{_KEY_STARTS})", 0)
    secret_key = F.concat(start, F.substr(drawn, F.length(start) + 1))
    new = F.when(kind == "email", email).when(kind == "address", address).when(kind == "secret", secret)
    new = new.when(kind == "card", F.concat(body, last.cast("string"))).when(kind == "phone", phone).when(kind == "key", secret_key)
    for name, names in GIVEN_NAMES.items():
        step = 1 + _number(_digest(key, name), 0, len(names) - 1)
        listed = F.split(F.lit(" ".join(names)), " ")
        new = new.when(kind == name, F.element_at(listed, F.pmod(F.array_position(listed, entity) - 1 + step, F.lit(len(names))).cast("int") + 1))
    for script, parts in SYLLABLES.items():
        made = F.initcap(F.concat(*[F.element_at(F.array(*map(F.lit, parts)), _number(digest, 3 * k, len(parts)) + 1) for k in range(4 + min(attempt, 16))]))
        ending = F.when(entity.endswith("а"), "ова").otherwise("ов") if script == "cyrillic" else F.lit("")
        new = new.when(kind == script, F.concat(made, ending))
    return new


def written_like(found: Column, kind: Column, new: Column) -> Column:
    """A surrogate in the case, spacing and punctuation of the original."""
    digits = F.regexp_replace(new, r"\D", "")
    # Digits are counted from the end, as a phone number may be written with or without its country.
    from_end = lambda i: F.length(F.regexp_replace(F.substr(found, i + 1), r"\D", ""))
    digit = lambda c, i: F.when(c.rlike(r"^\d$") & (from_end(i) <= F.length(digits)), F.substr(digits, F.length(digits) - from_end(i) + 1, F.lit(1)))
    spaced = F.array_join(F.transform(F.split(found, ""), lambda c, i: digit(c, i).otherwise(c)), "")
    return F.when(kind.isin("card", "phone"), spaced).when(
        kind.isin("email", "secret") & (found == F.upper(found)) & (found != F.lower(found)), F.upper(new)).otherwise(new)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, new) for distinct (kind, entity), with no surrogate used twice.

    An entity tries again if its surrogate is one already, or is itself an
    entity of the corpus. Given names change places within their list, which
    can't collide.
    """
    tries, waiting, settled = 0, entities, None
    while waiting.take(1):
        drawn = staged(waiting.withColumn("new", surrogate(F.col("kind"), F.col("entity"), key, tries)), "drawn-surrogates")
        first = drawn.groupBy("kind", "new").agg(F.min("entity").alias("entity"))
        real = entities.select("kind", F.col("entity").alias("new")).where(~F.col("kind").isin(*GIVEN_NAMES))
        used = real if settled is None else real.union(settled.select("kind", "new"))
        won = staged(first.join(used, ["kind", "new"], "left_anti").select("kind", "entity", "new"), "surrogates")
        waiting = staged(drawn.join(won, ["kind", "entity"], "left_anti").select("kind", "entity"), "colliding-entities")
        settled, tries = (won if settled is None else settled.union(won)), tries + 1
    return entities.withColumn("new", F.lit("")) if settled is None else settled


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs``, with personal data in ``text`` replaced, and ``n_replaced``.

    Texts without personal data, null ones too, stay as they are. Rows may
    repeat; equal texts change alike. A column named ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    concerned = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    same_text = [F.xxhash64("text").alias("_a"), F.xxhash64(F.lit(1), "text").alias("_b")]
    found = staged(
        docs.where(concerned).select(*same_text, F.regexp_extract_all("text", pattern_of(F.col("text")), F.lit(0)).alias("all"))
        .groupBy("_a", "_b").agg(F.first("all").alias("all"))
        .select("_a", "_b", F.posexplode("all").alias("place", "found"))
        .withColumn("kind", kind_of(F.col("found"))).withColumn("entity", entity_of(F.col("kind"), F.col("found"))), "personal-data",
    )
    new = assign(staged(found.select("kind", "entity").distinct(), "entities"), key)
    changes = (
        found.join(new, ["kind", "entity"])
        .select("_a", "_b", F.struct("place", written_like(F.col("found"), F.col("kind"), F.col("new")).alias("new")).alias("change"))
        .groupBy("_a", "_b").agg(F.array_sort(F.collect_list("change")).getField("new").alias("_new"))
    )
    between = F.split("row.text", pattern_of(F.col("row.text")), -1)
    replaced = F.coalesce("_new", F.array().cast("array<string>"))
    text = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = docs.columns
    rows = docs.where(concerned).select(F.struct(*columns).alias("row"), *same_text)  # no name can clash with those used here
    changed = rows.join(staged(changes, "changes"), ["_a", "_b"], "left")
    return docs.where(~concerned).select(*columns, F.lit(0).alias("n_replaced")).union(
        changed.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns], F.size(replaced).alias("n_replaced"))
    )
