"""Replacement of personal data and secrets by surrogates of the same type and format.

A surrogate depends on a secret key and the value alone, so one value gets the
same surrogate in every document. Surrogates that would fall together are drawn
again until different values have different ones.
"""

from __future__ import annotations

import hmac
import json
import random
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rentlens.llm.columns import unused_name
from rentlens.session import materialize
from rentlens.sources.tables import read_table

#: Given names by script and gender; a name is replaced by one of its own list.
NAMES = {
    ("latin", "f"): "Alice Clara Diana Elena Emma Julia Laura Maria Nora Sofia".split(),
    ("latin", "m"): "Adam Bruno Daniel David Felix Hugo Martin Oscar Simon Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Андрей Борис Виктор Иван Михаил Олег Павел Сергей".split(),
}
#: Forms of address by gender, which mark the name after them.
TITLES = {"f": "Mrs Ms Miss Mme Madame Frau Sra Señora Г-жа".split(), "m": "Mr Monsieur Herr Sr Señor Г-н".split()}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+"
_TITLES = {title: gender for gender, titles in TITLES.items() for title in titles}
_NAME = rf"\b(?P<title>{'|'.join(sorted(_TITLES, key=len, reverse=True))})\b\.? (?P<given>{_CAPITAL} )?(?P<surname>{_CAPITAL})"
#: Phone numbers: international, in three and four digits after an area code, in pairs, and with an area code that begins with 0.
_PHONES = (
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d(?:[ .-]?\d{2,4}){3,5}|\d{2,4}(?:[ .-]?\d{2,4}){1,4})",
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"0[1-9](?P<between>[ .-]?)\d\d(?:(?P=between)\d\d){3}",
    r"\(?0[1-9]\d{1,3}(?:\) ?|[ /-])(?:\d{6,8}|\d{3,4}[ -]\d{3,4})",
    r"0[1-9]\d{8,9}",
)
#: What to leave out of a phone number to compare it: marks, and the 0 that is not dialled after a country code.
_NO_PHONE_DIGIT = r"\(0\)|\D"
#: The country code at the start of a phone number's digits, or the 0 in its place.
_COUNTRY_CODE = re.compile(r"[017]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_MARKED = re.compile("|".join([
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    r"(?P<access_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)",
    r"\b(?i:password|passwd|pwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?(?P<secret>[^\s\"']{6,})",
    rf"(?P<ip>(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d))",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?P<card>(?<![\w-])\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?![\w-]))",
    r"(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    rf"(?P<phone>(?<![\w+])(?:{'|'.join(_PHONES)})(?![\w-]))",
]))
_KINDS = [kind for kind in _MARKED.groupindex if kind not in ("gap", "between")]
_NAMED = re.compile(_NAME)
_LETTERS_ONLY = re.compile(r"[^\W\d_]+")
#: Letters by which a letter of a name is replaced: vowels by vowels, others by others, within a script.
_LETTERS = ("aeiou", "bcdfghjklmnprstvw", "аеиоу", "бвгдзклмнпрст")


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of all personal data and secrets, in text order; value is the form that copies share.

    A name is known by a form of address before it; every other mention of it
    in the same text, before or after, is then found as well.
    """
    found = []
    if re.search(r"[\d@]|[=:]", text):
        for match in _MARKED.finditer(text):
            kind = next(kind for kind in _KINDS if match[kind] is not None)
            found.append((*match.span(kind), kind, _plain(kind, match[kind])))
    if any(title in text for title in _TITLES):
        given, surnames = {}, {}
        for match in _NAMED.finditer(text):
            if match["given"]:
                name = match["given"].strip()
                given[name] = given[name.upper()] = (f"given_{_TITLES[match['title']]}", name)
                found.append((match.start("given"), match.end("given") - 1, *given[name]))
            name = match["surname"]
            surnames[name] = surnames[name.upper()] = ("surname", name)
            found.append((*match.span("surname"), *surnames[name]))
        names = given | surnames
        if names:
            found += [(*word.span(), *names[word[0]]) for word in _LETTERS_ONLY.finditer(text) if word[0] in names]
    found.sort()
    entities, end = [], 0
    for entity in found:
        if entity[0] >= end:
            entities.append(entity)
        end = max(end, entity[1])
    return entities


def surrogate(key: bytes, kind: str, value: str, written: str, attempt: int = 0) -> str:
    """A replacement for ``value`` in the format in which it is ``written``.

    Later attempts grow longer, since short values have few surrogates of their
    own length. Forms of fixed length (cards, addresses and the like) stay.
    """
    longer = attempt // 2
    draw = random.Random(hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    if kind.startswith("given"):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        name = draw.choice(NAMES[script, kind[-1]])
        if longer:
            name += "-" + "".join(_other(letter, "", draw) for letter in (name * longer).capitalize())
        return name.upper() if written.isupper() else name
    if kind == "ip":
        return ".".join(str(draw.randint(1, 254)) for _ in range(4))
    digits = "0123456789abcdef" if kind == "secret" and re.fullmatch("[0-9a-f]+", written) and re.search("[a-f]", written) else "0123456789"
    if kind == "phone":
        code = _COUNTRY_CODE.match(value)[0]
        drawn = code + draw.choice("123456789") + "".join(draw.choice(digits) for _ in value[len(code) + 1:])
        own = iter(drawn[-len(re.sub(_NO_PHONE_DIGIT, "", written)):])
        more = longer if len(value) < 9 else 0
        return re.sub(r"\(0\)|\d", lambda part: next(own) if part[0].isdigit() else part[0], written) + "".join(draw.choice(digits) for _ in range(more))
    if kind == "surname":
        written += written[-1] * longer
    elif kind == "secret":
        written += "0" * longer
    fixed = {"access_key": 4, "iban": 2, "card": 1}.get(kind, 0)
    if kind == "email":
        written, ending = "a" * longer + written[:written.rindex(".")], written[written.rindex("."):]
    else:
        ending = ""
    result = written[:fixed] + "".join(_other(character, digits, draw) for character in written[fixed:]) + ending
    return _with_check_digit(result) if kind == "card" and _luhn(written) == 0 else result


def _plain(kind: str, written: str) -> str:
    """The form of a value in which its copies are equal."""
    if kind == "phone":
        return _phone_digits(written)
    return written.lower() if kind == "email" else re.sub(r"\D", "", written) if kind == "card" else written.replace(" ", "") if kind == "iban" else written


def _phone_digits(written: str) -> str:
    """All digits of a phone number with its country code, or with the 0 that stands for it.

    Ten digits without either are a North American number, whose code is 1.
    """
    digits = re.sub(_NO_PHONE_DIGIT, "", written)
    return digits if written[0] == "+" or digits[0] == "0" or len(digits) != 10 else f"1{digits}"


def _other(character: str, digits: str, draw: random.Random) -> str:
    """Another character of the same sort; marks stay."""
    if character.isdigit() or len(digits) > 10:
        return draw.choice(digits)
    if not character.isalpha():
        return character
    lower = character.lower()
    script = 2 if "а" <= lower <= "ё" else 0
    letter = draw.choice(_LETTERS[script if lower in "aeiouyаеиоуыэюяёàáâäèéêëìíîïòóôöùúûü" else script + 1])
    return letter.upper() if character.isupper() else letter


def _luhn(card: str) -> int:
    digits = [int(c) for c in card if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def _with_check_digit(card: str) -> str:
    return card[:-1] + str((int(card[-1]) - _luhn(card)) % 10)


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and n_replaced added.

    One value has one surrogate throughout; different values of a kind have
    different surrogates, and none that is a real value of the collection.
    Texts without entities, empty and null texts stay as they are.
    """
    docs = docs.drop("n_replaced")
    text_key = F.xxhash64(docs["text"])
    found = materialize(docs.select(text_key.alias("text_key"), F.explode(_entities("text")).alias("entity"))
                        .select("text_key", "entity.kind", "entity.value", "entity.written").distinct())
    again = _redrawn(found, key)
    redrawn = (found.join(again, ["kind", "value"]).groupBy("text_key")
               .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "value"), "attempt"))).alias("attempts")))
    held = docs.join(redrawn, text_key == redrawn["text_key"], "left")
    replaced = unused_name(docs, "replaced")
    result = held.select(*[docs[f"`{c}`"] for c in docs.columns], _replacer(key)(docs["text"], F.to_json(redrawn["attempts"])).alias(replaced))
    return result.select(*[F.col(f"{replaced}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], f"{replaced}.n_replaced")


def private_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_private(docs, key=spark.conf.get("rentlens.surrogate.key", "rentlens").encode())


def _redrawn(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate was taken."""
    drawn = _surrogate_of(key)
    values = found.groupBy("kind", "value").agg(F.min("written").alias("written"))
    current = materialize(values.withColumn("attempt", F.lit(0)).withColumn("drawn", drawn("kind", "value", "written", "attempt")))
    while True:
        owners = current.groupBy("kind", "drawn").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count(F.lit(1)).alias("sharing"))
        real = current.select("kind", F.col("value").alias("drawn"), F.lit(True).alias("real"))
        checked = current.join(owners, ["kind", "drawn"]).join(real, ["kind", "drawn"], "left")
        taken = F.col("real").isNotNull() | ((F.col("sharing") > 1) & (F.col("owner.value") != F.col("value")))
        checked = materialize(checked.select("kind", "value", "written", (F.col("attempt") + taken.cast("int")).alias("attempt"), taken.alias("taken"), "drawn"))
        if checked.filter("taken").isEmpty():
            return current.filter("attempt > 0").select("kind", "value", "attempt")
        current = materialize(checked.withColumn(
            "drawn", F.when(F.col("taken"), drawn("kind", "value", "written", "attempt")).otherwise(F.col("drawn"))).drop("taken"))


def _surrogate_of(key: bytes):
    @F.pandas_udf(T.StringType())
    def drawn(kinds: pd.Series, values: pd.Series, written: pd.Series, attempts: pd.Series) -> pd.Series:
        rows = [plain_surrogate(key, *row) for row in zip(kinds, values, written, attempts)]
        return pd.Series(rows, dtype="object")

    return drawn


def plain_surrogate(key: bytes, kind: str, value: str, written: str, attempt: int) -> str:
    """The surrogate in the form in which values are compared."""
    made = surrogate(key, kind, value, value if kind == "surname" or kind.startswith("given") else written, attempt)
    return _plain(kind, made)


@F.pandas_udf(T.ArrayType(T.StructType().add("kind", "string").add("value", "string").add("written", "string")))
def _entities(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"kind": kind, "value": value, "written": text[start:end]}
                                   for start, end, kind, value in find_entities(text or "")])


def _replacer(key: bytes):
    @F.pandas_udf(T.StructType().add("text", "string").add("n_replaced", "long"))
    def replace(texts: pd.Series, redrawn: pd.Series) -> pd.DataFrame:
        rows = []
        for text, attempts in zip(texts, redrawn):
            attempts, parts, at = json.loads(attempts) if attempts else {}, [], 0
            entities = find_entities(text or "")
            for start, end, kind, value in entities:
                parts += [text[at:start], surrogate(key, kind, value, text[start:end], attempts.get(f"{kind}:{value}", 0))]
                at = end
            rows.append(("".join([*parts, text[at:]]) if entities else text, len(entities)))
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    return replace
