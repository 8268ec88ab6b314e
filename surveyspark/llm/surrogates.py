"""Replacing personal data and secrets in texts by made-up values of the same kind.

The same value gets the same surrogate everywhere, however it is written, and different
values get different ones: surrogates are drawn from a secret key and the value, and where
two values drew the same or one drew a value that really occurs, it draws again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import table_path

_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
_TIME = rf"{_YEAR}[ .-]{_MONTH}[ .-]{_DAY}(?!\d)|{_DAY}[ .-]{_MONTH}[ .-]{_YEAR}(?!\d)|{_YEAR}[ .-]{_YEAR}(?!\d)"
# Kinds in order of precedence. Names are found behind a title, which tells the gender; a full
# one is split into a first name of kind woman or man and a surname.
PATTERNS = {
    "email": r"[\w.%+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\b(?:sk|ghp|xox[bap])[-_][\w-]{16,}|(?ai:\b(?:api[_-]?key|token|secret|password|passwd|pwd)\s*[=:]\s*[\"']?)[^\s\"']{6,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.-])(?:[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})(?![\d-])",
    "phone": rf"(?<![\w.-])(?!{_TIME})" + r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}(?![\w.-]*\d)|(?<!\w)\+\d{8,15}(?!\d)",
    "woman": r"(?:(?<=\bMrs\. )|(?<=\bMrs )|(?<=\bMs\. )|(?<=\bMs )|(?<=\bFrau )|(?<=\bMme )|(?<=\bSra\. )|(?<=\bг-жа ))[^\W\d_]+(?: [A-ZÀ-ÞА-Я][^\W\d_]+)?",
    "man": r"(?:(?<=\bMr\. )|(?<=\bMr )|(?<=\bHerr )|(?<=\bSr\. )|(?<=\bг-н ))[^\W\d_]+(?: [A-ZÀ-ÞА-Я][^\W\d_]+)?",
}
# What every match of a pattern holds beside digits: one of these, or in lower case one of those.
# A text with neither needs no closer look.
HINTS = ["@", "AKIA", "sk-", "sk_", "ghp", "xox", "Mr", "Ms", "Sr", "Frau ", "Herr ", "Mme ", "г-н ", "г-жа "]
LOWER_HINTS = ["token", "secret", "passw", "pwd", "api"]
MOST_DRAWS = 100  # each eighth makes surrogates longer by one sign, so this is never reached by chance
NAMES = {
    ("woman", "latin"): ["Alma", "Berta", "Clara", "Dora", "Elena", "Flora", "Greta", "Hilda", "Irma", "Julia", "Klara", "Lina", "Marta", "Nora", "Olga", "Paula"],
    ("man", "latin"): ["Anton", "Bruno", "Carlo", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Martin", "Nils", "Oskar", "Paul"],
    ("woman", "cyrillic"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Игорь"],
}
SYLLABLES = {"latin": ["ba", "den", "fer", "gol", "han", "kes", "lo", "mar", "nel", "ros", "sta", "tin", "ver", "wal", "zim", "ri"],
             "cyrillic": ["ба", "вел", "гор", "дан", "кар", "ле", "мир", "нов", "пет", "рос", "сам", "тар"]}
_KINDS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
_ASSIGNED = re.compile(r"(?i)^(?:api[_-]?key|token|secret|password|passwd|pwd)\s*[=:]\s*[\"']?")


def _luhn_digit(digits: str) -> str:
    total = sum(sum(divmod(int(x) * (2 - k % 2), 10)) for k, x in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(iban: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in iban[4:] + iban[:2] + '00')) % 97:02d}"


def _names_in(text: str, titled: list[re.Match]) -> Iterator[tuple[int, int, str, str]]:
    """First names and surnames behind titles, and the same names elsewhere in the text."""
    kinds = {}
    for match in titled:
        first, *last = match[0].split(" ")
        if last:
            kinds.setdefault(first, match.lastgroup)
            kinds[last[0]] = "surname"
    for match in titled:
        kinds.setdefault(match[0].split(" ")[0], "surname")
    behind_title = {match.start() for match in titled}
    for match in _WORD.finditer(text):
        # A word in small letters is a name behind a title only.
        if match[0] in kinds and (not match[0][0].islower() or match.start() in behind_title):
            yield match.start(), match.end(), kinds[match[0]], match[0]


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) in order: value is the same for all ways to write an entity."""
    found, titled = [], []
    for match in _KINDS.finditer(text):
        if match.lastgroup in ("woman", "man"):
            titled.append(match)
        else:
            found += _entity(match)
    if titled:
        names, others, k = list(_names_in(text, titled)), found, 0
        found = [*others]
        for name in names:  # not inside an address or another entity
            while k < len(others) and others[k][1] <= name[0]:
                k += 1
            if k == len(others) or name[1] <= others[k][0]:
                found.append(name)
        found.sort()
    yield from found


def _entity(match: re.Match) -> Iterator[tuple[int, int, str, str]]:
    kind, start, found = match.lastgroup, match.start(), match[0]
    if kind == "secret" and (named := _ASSIGNED.match(found)):
        start, found = start + named.end(), found[named.end():]
    digits = re.sub(r"\D", "", found)
    if not (any(map(str.isalnum, found)) if kind == "secret"  # not a masked one
            else (7 if found[0] in "+(" else 9) <= len(digits) <= 15 if kind == "phone"
            else _luhn_digit(digits[:-1]) == digits[-1] and not re.fullmatch(rf"{_YEAR}(?:[ -]{_YEAR})+", found) if kind == "card"
            else _iban_check(found.replace(" ", "")) == found[2:4] if kind == "iban" else True):
        return
    value = {"email": found.lower(), "iban": found.replace(" ", ""), "card": digits, "phone": digits}.get(kind, found)
    yield start, match.end(), kind, value


def surrogate(key: bytes, kind: str, value: str, draw: int) -> str:
    """A made-up value of the kind, in the form of ``value``; each draw gives another one."""
    seed = hmac.digest(key, f"{kind}\0{value}\0{draw}".encode(), "sha256")
    stream = int.from_bytes(hashlib.shake_256(seed).digest(len(value) + 32))

    def pick(options):
        nonlocal stream
        stream, k = divmod(stream, len(options))
        return options[k]

    def same_form(text: str) -> str:
        kinds = ("0123456789", "abcdef" if re.fullmatch(r"[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        return "".join(pick(kinds[0 if c.isdigit() else 1 if c.islower() else 2]) if c.isalnum() else c for c in text)

    more = "".join(pick("0123456789") for _ in range(draw // 8))  # where all values of this length may be taken
    if kind in ("woman", "man", "surname"):
        script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
        syllables = lambda count: "".join(pick(SYLLABLES[script]) for _ in range(count))
        if kind == "surname":
            return syllables(3 + draw).capitalize()
        return pick(NAMES[kind, script]) + (syllables(1 + draw) if draw else "")
    if kind == "email":
        name, host = value.rsplit("@", 1)
        return f"{same_form(name)}{more}{'' if len(name) > 5 else pick(range(10 ** 6))}@{same_form(host.split('.')[0])}.example.org"
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind == "card":
        made = value[0] + same_form(value[1:-1]) + more
        return made + _luhn_digit(made)
    if kind == "phone":  # the country or area code stays
        return value[:1] + same_form(value[1:]) + more
    if kind == "iban":
        made = same_form(value[4:]) + more
        return f"{value[:2]}{_iban_check(f'{value[:2]}00{made}')}{made}"
    return ("AKIA" if value.startswith("AKIA") else "") + same_form(value[4:] if value.startswith("AKIA") else value) + more


def written_like(found: str, made: str) -> str:
    """``made`` with the spaces and signs of ``found``, where both have as many letters and digits."""
    signs = re.findall(r"[^\W_]", found)
    if len(signs) != len(made) or not made.isalnum():
        return made
    rest = iter(made)
    return "".join(next(rest) if c.isalnum() else c for c in found)


def _surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, made) for distinct (kind, value), all made values distinct and unlike real ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(x).to_pylist() for x in ("kind", "value", "draw")))
            yield batch.append_column("made", pa.array([surrogate(key, *row) for row in rows], pa.string()))

    done, left, draw = None, values, 0
    while True:
        drawn = left.withColumn("draw", F.lit(draw)).mapInArrow(run, "kind string, value string, draw int, made string").drop("draw")
        taken = values.select("kind", F.col("value").alias("made"))
        taken = (taken if done is None else taken.unionByName(done.select("kind", "made"))).distinct().withColumn("taken", F.lit(True))
        first = drawn.groupBy("kind", "made").agg(F.min("value").alias("first"))
        judged = stored(drawn.join(first, ["kind", "made"]).join(taken, ["kind", "made"], "left")
                        .withColumn("good", F.col("taken").isNull() & (F.col("first") == F.col("value"))).select("kind", "value", "made", "good"), "surrogates")
        good = judged.filter("good").drop("good")
        done = good if done is None else done.unionByName(good)
        left = judged.filter("not good").select("kind", "value")
        if left.isEmpty():
            return done
        draw += 1
        if draw == MOST_DRAWS:
            raise RuntimeError(f"no free surrogates after {draw} draws")


def may_hold_entities(text: str) -> Column:
    lower = F.lower(text)
    return reduce(Column.__or__, [F.rlike(text, F.lit(r"\p{Nd}")), *map(F.col(text).contains, HINTS), *map(lower.contains, LOWER_HINTS)])


def replace_entities(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for all entities in ``text_col``, and n_entities, their number.

    Every row and all other columns stay as they are. Null and empty texts have no entity.
    People are recognised by a title before their name, then replaced wherever the text names
    them; people whom a text never gives a title stay. Masked secrets, dates, years and numbers
    whose check digit is wrong for a card or bank account stay too.
    Only texts that hold entities are shuffled.
    """
    kept = docs.columns
    number = "n_entities"
    rows = docs.withColumn("_row", F.when(may_hold_entities(text_col), F.xxhash64(text_col)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, kind, value) for row, text in zip(batch.column("_row").to_pylist(), batch.column("text").to_pylist())
                     for kind, value in {x[2:] for x in find_entities(text)}]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found) if found else ((), (), ()), (pa.int64(), pa.string(), pa.string()))],
                                  names=["_row", "kind", "value"])

    # Equal texts have equal entities, so texts are named by their hash.
    entities = stored(rows.filter("_row is not null").select("_row", F.col(text_col).alias("text")).mapInArrow(
        find, "_row long, kind string, value string"), "entities")
    made = _surrogates(entities.select("kind", "value").distinct(), key)
    table = (entities.distinct().join(made, ["kind", "value"]).groupBy("_row")
             .agg(F.collect_list(F.struct("kind", "value", "made")).alias("_made")))  # as long as a text's entities
    joined = rows.filter("_row is not null").join(table, "_row", "left")

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, own in zip(batch.column(text_col).to_pylist(), batch.column("_made").to_pylist()):
                made = {(x["kind"], x["value"]): x["made"] for x in own or ()}
                parts, end, count, before = [], 0, 0, None
                for start, stop, kind, value in find_entities(text) if made else ():
                    if (kind, value) in made:
                        parts += [text[end:start], written_like(text[start:stop], made[kind, value])]
                        count += not (kind == "surname" and before in ("woman", "man") and text[end:start] == " ")  # a full name is one entity
                        end, before = stop, kind
                texts.append("".join([*parts, text[end:]]))
                counts.append(count)
            columns = [pa.array(texts, pa.string()) if x == text_col else batch.column(x) for x in kept if x != number]
            yield pa.record_batch([*columns, pa.array(counts, pa.int32())], names=[*(x for x in kept if x != number), number])

    schema = docs.drop(number).withColumn(number, F.lit(0)).schema
    clean = rows.filter("_row is null").drop("_row", number).withColumn(number, F.lit(0))
    return joined.select(*(x for x in kept if x != number), "_made").mapInArrow(put, schema).unionByName(clean)


def documents_with_surrogates(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for its personal data and secrets.

    With the same secret key, values get the same surrogates in every run. Without one, a
    run draws its own key and forgets it.
    """
    return replace_entities(spark.read.parquet(table_path(root, "documents")), key or secrets.token_bytes(32))
