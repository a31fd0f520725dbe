"""Replacing personal data with keyed surrogates of the same type, gender, script and format.

Every detected value is reduced to what identifies it: a phone number to its digits, a name to its
lower-case words. A keyed hash of that gives its surrogate, so all mentions of a value, however they
are written, change alike and stay linked, while nothing leads back without the key. A surrogate is
taken only if no other value has it and no real value equals it; the others draw again. Surrogates
are settled once per distinct value, then written into the texts in the form each mention had.

All steps are Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.llm.tables import stored
from nestflow.session import new_work_dir

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Signor|Господин|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Signora|Госпожа|госпожа"
# A capitalised word; the s of a possessive isn't part of it.
_NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!s(?!\p{L}))\p{L}[\p{L}\p{M}]*+)*+"
_INITIAL = r"\p{Lu}\.(?= \p{Lu})"
_HEX = "[0-9A-Fa-f]{1,4}"
_SECRET_LEAD = r"""(?i:password|passwd|secret|token|api[_-]?key)\s{0,2}[=:]\s{0,2}["']?"""

# What each kind of personal data looks like, tried in this order at every place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]*[\p{L}\p{N}])+",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?:{MALE_TITLES}|{FEMALE_TITLES})\.?(?: (?:{_INITIAL}|{_NAME}))++",
    "secret": rf"""(?<![\p{{L}}\p{{N}}]){_SECRET_LEAD}[^\s"']{{6,}}+""",
    "access_key": r"(?<![\p{L}\p{N}])A[KS]IA[A-Z0-9]{16}(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    # Addresses of networks start with four digits, unlike times of day and slices in code.
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:])(?:{_HEX}(?::{_HEX}){{7}}|[23Ff][0-9A-Fa-f]{{3}}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}\p{{N}}:])",
    "ip": r"(?<![\p{N}.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?!\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "card": r"(?<![\p{L}\p{N}.-])(?:[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|2[2-7]\d{2}(?:[ -]?\d{4}){3})(?![\p{N}-])",
}
ANY_PATTERN = "|".join(PATTERNS.values())

# Syllables of invented names by script. Given names end by gender; surnames end alike for both.
_SYLLABLES = {
    "latin": {
        "start": "Al Bel Cor Dar El Fen Gal Hal Is Jor Kal Lor Mar Nor Or Per Ros Sal Tor Val",
        "middle": "a de i ma ne ri so ta ve li",
        "given_m": "n rd s ric ton",
        "given_f": "na lia ra sa ette",
        "surname": "man son berg ley ford well",
    },
    "cyrillic": {
        "start": "Ал Бел Вер Гал Дар Ел Жан Зор Ил Кор Лар Мар Нор Ол Пол Рос Сав Тор Фед Яр",
        "middle": "а де и ма не ри со та ве ли",
        "given_m": "н рд с мир слав",
        "given_f": "на лия ра са мила",
        "surname": "енко ук ых ко чук дзе",
    },
}
# Far more draws than any kind needs while its format has room for twice its values.
MOST_DRAWS = 60
# After so many draws, e-mail addresses and secrets get one more letter with each.
DRAWS_OF_SAME_LENGTH = 6
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _number(digest: Column, i: Column | int) -> Column:
    """The i-th byte of a hexadecimal digest, starting over after 31."""
    place = (F.lit(i) if isinstance(i, int) else i) % 31 * 2 + 1
    return F.conv(F.substring(digest, place, F.lit(2)), 16, 10).cast("int")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed only once, however often lambdas in ``use`` need it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pick(choices: Column, number: Column) -> Column:
    return F.get(choices, number % F.size(choices))


def _same_shape(value: Column, digest: Column) -> Column:
    """Replace digits by digits and letters by letters of the same case; keep everything else."""
    small = F.when(value.rlike("^[0-9a-f]+$"), F.lit("abcdef")).otherwise(F.lit(_LOWER))

    def drawn(c: Column, i: Column, known: Column) -> Column:
        letters = (
            F.when(c.rlike(r"^\d$"), F.lit(_DIGITS)).when(c.rlike(r"^\p{Lu}$"), F.lit(_UPPER)).when(c.rlike(r"^\p{L}$"), known["small"])
        )
        return F.coalesce(F.substring(letters, _number(known["digest"], i) % F.length(letters) + 1, F.lit(1)), c)

    known = F.struct(digest.alias("digest"), small.alias("small"))
    return _once(known, lambda k: F.array_join(F.transform(F.split(value, ""), lambda c, i: drawn(c, i, k)), ""))


def _card(digits: Column, digest: Column) -> Column:
    """Card digits of the same network and length that end in a valid check digit."""
    drawn = _same_shape(F.substring(digits, F.lit(3), F.length(digits) - 2), digest)
    # Of the numbers that start with 2, only those from 22 to 27 are cards.
    second = F.when(digits.startswith("2"), F.translate(F.substring(drawn, 1, 1), "012789", "345634")).otherwise(F.substring(drawn, 1, 1))
    body = F.concat(F.substring(digits, 1, 1), second, F.substring(drawn, 2, 40))

    def weighed(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when((F.length(digits) - i) % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(
        F.transform(F.filter(F.split(body, ""), lambda c: c != ""), weighed), F.lit(0), lambda s, n: s + n
    )
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _name(kind: Column, value: Column, digest: Column, attempt: int) -> Column:
    def built(script: str) -> Column:
        part = {k: F.split(F.lit(v), " ") for k, v in _SYLLABLES[script].items()}
        middles = [_pick(part["middle"], _number(digest, 2 + i)) for i in range(2 + attempt)]
        end = F.when(kind == "given_m", _pick(part["given_m"], _number(digest, 1)))
        end = end.when(kind == "given_f", _pick(part["given_f"], _number(digest, 1)))
        return F.concat(_pick(part["start"], _number(digest, 0)), *middles, end.otherwise(_pick(part["surname"], _number(digest, 1))))

    return F.when(value.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A keyed draw for a value; each attempt draws anew.

    Names, and after some attempts e-mail addresses and secrets, grow so they never run out.
    """
    hashed = lambda *parts: F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    digest = hashed(kind, value, F.lit(str(attempt)))
    more = max(attempt + 1 - DRAWS_OF_SAME_LENGTH, 0)
    longer = F.translate(F.substring(digest, -more, more), _DIGITS, "ghijklmnop") if more else F.lit("")
    host = F.substring_index(value, "@", -1)
    address = F.concat(
        _same_shape(F.substring_index(value, "@", 1), digest),
        longer,
        F.lit("@"),
        # The host depends on the host alone, so colleagues stay colleagues; the domain is reserved.
        _same_shape(F.substring_index(host, ".", 1), hashed(F.lit("host"), host)),
        F.lit(".example."),
        F.substring_index(host, ".", -1),
    )
    # Addresses from a range that no network uses, and from all of them should that run out.
    first = _number(digest, 0) % 15 + 240 if attempt < 8 else _number(digest, 0) % 223 + 1
    ip = F.concat_ws(".", first.cast("string"), *[_number(digest, i).cast("string") for i in (1, 2, 3)])
    # The range that is reserved for documentation.
    ipv6 = F.concat_ws(":", F.lit("2001:0db8"), *[F.substring(digest, 4 * i + 1, 4) for i in range(6)])
    drawn = _same_shape(value, digest)
    # Ten-digit numbers: neither the area nor the exchange starts with 0 or 1.
    digit = lambda n, to: F.translate(F.substring(drawn, n, 1), "01", to)
    phone = F.concat(digit(1, "29"), F.substring(drawn, 2, 2), digit(4, "38"), F.substring(drawn, 5, 6))
    return (
        F.when(kind == "email", address)
        .when(kind == "secret", F.concat(drawn, longer))
        .when(kind == "ip", ip)
        .when(kind == "ipv6", ipv6)
        .when((kind == "phone") & (F.length(value) == 10), phone)
        .when(kind == "card", _card(value, digest))
        .when(kind == "access_key", F.concat(F.substring(value, 1, 4), _same_shape(F.substring(value, 5, 16), digest)))
        .when(kind == "iban", F.concat(F.substring(value, 1, 2), _same_shape(F.substring(value, 3, 40), digest)))
        .when(kind.isin("given_m", "given_f", "surname"), _name(kind, value, digest, attempt))
        .otherwise(drawn)
    )


def _name_parts(mention: Column) -> Column:
    """The parts of a titled name: its last word is the surname. Initials stay as they are."""
    words, title = F.split(mention, " "), F.substring_index(mention, " ", 1)
    given = F.when(title.rlike(f"^(?:{FEMALE_TITLES})\\.?$"), "given_f").otherwise("given_m")

    def word(text: Column, i: Column) -> Column:
        kind = F.when((i > 0) & ~text.endswith("."), F.when(i == F.size(words) - 1, "surname").otherwise(given))
        space = F.struct(F.lit(None).cast("string").alias("kind"), F.lit(" ").alias("text"))
        return F.array(space, F.struct(kind.alias("kind"), text.alias("text")))

    return F.slice(F.flatten(F.transform(words, word)), 2, 1_000_000)


def _known_names(text: Column) -> Column:
    """The words of all titled names of a text, in lower case, with the kind each has where it is first."""
    titled = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), _name_parts))
    # A single letter says too little to be found again without a title.
    named = F.filter(titled, lambda p: p["kind"].isNotNull() & (F.length(p["text"]) > 1))
    return F.array_distinct(F.transform(named, lambda p: F.struct(F.lower(p["text"]).alias("text"), p["kind"].alias("kind"))))


def _pattern(known: Column) -> Column:
    """What to replace in a text: all kinds of personal data, and its known names without a title."""
    # Longer names come before those they start with.
    words = F.array_join(F.sort_array(F.array_distinct(known["text"]), asc=False), "|")
    again = F.concat(
        F.lit(ANY_PATTERN + r"|(?<![\p{L}\p{M}\p{N}])(?=\p{Lu})(?iu:"), words, F.lit(r")(?![\p{L}\p{M}\p{N}])")
    )
    return F.when(F.size(known) > 0, again).otherwise(F.lit(ANY_PATTERN))


def _mentions(text: Column) -> Column:
    """The personal data of a text in order; ``role`` is the kind of a name without a title, else empty."""

    def found(known: Column) -> Column:
        def with_role(mention: Column) -> Column:
            at = F.array_position(known["text"], F.lower(mention))
            role = F.when(at > 0, F.get(known["kind"], (at - 1).cast("int"))).otherwise("")
            return F.struct(mention.alias("mention"), role.alias("role"))

        return F.transform(F.regexp_extract_all(text, _pattern(known), F.lit(0)), with_role)

    return _once(_known_names(text), found)


def _parts(mention: Column, role: Column) -> Column:
    """Split a mention into parts: what identifies someone, with its kind, and what stays as it is."""
    part = lambda kind, text: F.struct(F.lit(kind).cast("string").alias("kind") if not isinstance(kind, Column) else kind.alias("kind"), text.alias("text"))
    after = lambda lead: F.substring(mention, F.length(lead) + 1, F.length(mention))
    secret_lead = F.regexp_extract(mention, f"^{_SECRET_LEAD}", 0)
    country = F.regexp_extract(mention, r"^\+\d{1,3}(?=[ .(-])|^\+\d|^", 0)
    cases = F.when(role != "", F.array(part(role, mention)))
    # Secrets come next: they may hold an @ or look like anything else.
    cases = cases.when(secret_lead != "", F.array(part(None, secret_lead), part("secret", after(secret_lead))))
    cases = cases.when(F.instr(mention, "@") > 0, F.array(part("email", mention)))
    cases = cases.when(mention.rlike(f"^(?:{PATTERNS['name']})$"), _name_parts(mention))
    for kind in ("access_key", "iban", "ipv6", "ip", "ssn"):
        cases = cases.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), F.array(part(kind, mention)))
    phone = F.array(part(None, country), part("phone", after(country)))
    return cases.when(mention.rlike(f"^(?:{PATTERNS['phone']})$"), phone).otherwise(F.array(part("card", mention)))


def _all_groups(ip: Column) -> Column:
    """An IPv6 address in lower case with all its groups and zeros."""
    groups = lambda text: F.filter(F.split(text, ":"), lambda g: g != "")
    start = groups(F.substring_index(ip, "::", 1))
    end = F.when(F.contains(ip, F.lit("::")), groups(F.substring_index(ip, "::", -1))).otherwise(F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(start) - F.size(end))
    return F.lower(F.array_join(F.transform(F.concat(start, zeros, end), lambda g: F.lpad(g, 4, "0")), ":"))


def _identity(kind: Column, text: Column) -> Column:
    """What all ways of writing a value have in common."""
    return (
        F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(text, r"\D", ""))
        .when(kind == "iban", F.replace(text, F.lit(" "), F.lit("")))
        .when(kind == "ipv6", _all_groups(text))
        .when(kind.isin("email", "given_m", "given_f", "surname"), F.lower(text))
        .otherwise(text)
    )


def _written_like(text: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the separators of numbers, or the capitals of names, that the mention had."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("used"))

    def fill(so_far: Column, c: Column) -> Column:
        taken = c.rlike(r"^[\p{N}\p{L}]$")
        written = F.when(taken, F.substring(surrogate, so_far["used"] + 1, F.lit(1))).otherwise(c)
        return F.struct(F.concat(so_far["out"], written).alias("out"), (so_far["used"] + taken.cast("int")).alias("used"))

    filled = F.aggregate(F.split(text, ""), start, fill, lambda end: end["out"])
    capitals = kind.isin("given_m", "given_f", "surname") & (F.length(text) > 1) & (text == F.upper(text))
    return F.when(kind.isin("phone", "card", "ssn", "iban"), filled).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def assign_surrogates(values: DataFrame, key: str, folder: str) -> DataFrame:
    """Give each distinct (kind, value) a surrogate that no other value of its kind has or is."""
    taken = values.select("kind", F.lower("value").alias("drawn"))
    pending, settled = values, None
    for attempt in range(MOST_DRAWS):
        drawn = pending.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), key, attempt))
        drawn = drawn.withColumn("drawn", F.lower("surrogate"))
        turn = F.row_number().over(Window.partitionBy("kind", "drawn").orderBy("value"))
        free = drawn.withColumn("turn", turn).join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "drawn"], "left")
        free = free.select("kind", "value", "surrogate", "drawn", ((F.col("turn") == 1) & F.col("taken").isNull()).alias("free"))
        drawn = stored(free, f"{folder}/draw-{attempt}")
        won = drawn.where("free")
        settled = won if settled is None else settled.union(won)
        taken = taken.union(won.select("kind", "drawn"))
        pending = drawn.where("not free").select("kind", "value")
        if pending.isEmpty():
            return settled.select("kind", "value", "surrogate")
    raise RuntimeError("some kind of personal data has more values than its format has surrogates")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text_col``; all columns and rows stay.

    Null and empty texts and texts without personal data come back unchanged. Ids may be null or
    repeat: mentions are matched to rows by the id and the text's digest.
    """
    work = new_work_dir(docs.sparkSession, "surrogates")
    text = F.col(f"`{text_col}`")
    row_keys = [F.col(f"`{id_col}`").alias("_row_id"), F.md5(text).alias("_row_digest")]
    # A plain explode would search the texts twice more, to filter those without mentions.
    mentions = docs.select(*row_keys, F.posexplode_outer(_mentions(text)).alias("at", "found")).where("found is not null")
    mentions = mentions.select("_row_id", "_row_digest", "at", "found.*")
    mentions = stored(mentions.distinct(), f"{work}/mentions")
    parts = mentions.select("mention", "role").distinct()
    parts = parts.select("mention", "role", F.posexplode(_parts(F.col("mention"), F.col("role"))).alias("nth", "part"))
    parts = parts.select("mention", "role", "nth", "part.*").withColumn("value", _identity(F.col("kind"), F.col("text")))
    parts = stored(parts, f"{work}/parts")
    chosen = assign_surrogates(parts.where("kind is not null").select("kind", "value").distinct(), key, work)

    new_part = F.when(F.col("kind").isNull(), F.col("text")).otherwise(_written_like(F.col("text"), F.col("kind"), F.col("surrogate")))
    rewritten = parts.join(chosen, ["kind", "value"], "left").select("mention", "role", F.struct("nth", new_part.alias("new")).alias("part"))
    rewritten = rewritten.groupBy("mention", "role").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    rewritten = stored(rewritten.select("mention", "role", F.array_join("parts.new", "").alias("new")), f"{work}/rewritten")
    by_row = mentions.join(rewritten, ["mention", "role"]).groupBy("_row_id", "_row_digest")
    by_row = stored(by_row.agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("_new")), f"{work}/by-row")

    # The row travels as one struct, so its column names can't clash with those of the join.
    packed = docs.select(*row_keys, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    by_row = by_row.toDF("_found_id", "_found_digest", "_new")
    same_row = packed["_row_id"].eqNullSafe(by_row["_found_id"]) & (packed["_row_digest"] == by_row["_found_digest"])
    old = F.col("row")[text_col]
    between = F.split(old, _once(_known_names(old), _pattern), -1)
    joined = F.array_join(F.zip_with(between, F.col("_new.new"), lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
    new_text = F.when(F.col("_new").isNull(), old).otherwise(joined)
    result = packed.join(by_row.hint("merge"), same_row, "left")
    return result.select(*[(new_text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
