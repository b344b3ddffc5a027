"""Personal data and secrets replaced by surrogates of the same kind and format.

A surrogate comes from a keyed permutation of all values with the original's
format: the same entity always gets the same surrogate, two entities never
share one, and none is its own.  Names keep their script, gender and capitals,
and a name found once in a text is replaced wherever that text mentions it.
A name is found after a title or an introduction, or by a common given name.
``entities`` lists what was found, and the job fails should two entities share a
surrogate after all.

Defined results: a null text stays null; a text without entities is unchanged;
repeated rows stay; other columns pass through.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import table

DEFAULT_KEY = "change-me"

DIGITS = "0123456789"
VOWELS = "aeiouy"
CONSONANTS = "bcdfghjklmnpqrstvwxz"
#: Alphabets whose letters stand in for each other in names, by script and sound.
NAME_ALPHABETS = [VOWELS, CONSONANTS, "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
                  "áéíóú", "äöü", "àèìòù", "âêîôû"]
#: Given names by gender and script.
GIVEN_NAMES = [
    "Anna Clara Elena Emma Julia Laura Maria Nina Olivia Paula Sarah Sofia".split(),
    "Adam Daniel David Felix James John Lucas Martin Michael Paul Peter Thomas".split(),
    "Анна Вера Елена Ирина Мария Нина Ольга Татьяна".split(),
    "Алексей Борис Виктор Иван Николай Олег Павел Сергей".split(),
]
TITLES = (r"Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Herr|Frau|Monsieur|Madame|Docteur|Señor|Señora|Doctor|Doctora|Господин|Госпожа"
          r"|Доктор")
#: A word that can be a name, and what such words follow.
CAPITALISED = r"[^\W\d_a-zа-я][^\W\d_]+"
GIVEN = "|".join(sorted(n for names in GIVEN_NAMES for n in names))
INTRODUCTIONS = "|".join(f"(?<={words} )" for words in ("[Mm]y name is", "[Ii]ch heiße", "[Jj]e m'appelle", "[Mm]e llamo",
                                                        "[Мм]еня зовут"))

ENTITIES = {
    "email": r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"(?:(?<=(?i:password))|(?<=(?i:token))|(?<=(?i:secret))|(?<=(?i:api[_-]key)))"
              r"[\"']?\s?[=:]\s?[\"']?[^\s\"',;]{6,}",
    "bearer": r"(?<=\b(?i:bearer) )[\w.~+/-]{12,}=*",
    "ip6": r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
             r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    "name": rf"(?:\b(?:{TITLES})\.? |{INTRODUCTIONS}){CAPITALISED}(?: {CAPITALISED})?|\b(?:{GIVEN}) {CAPITALISED}",
}
#: What stands before the names of a person; later mentions have none.
TITLE = re.compile(rf"(?:(?:{TITLES})\.? )?")
FIND = re.compile("|".join(f"(?P<{k}>{p})" for k, p in ENTITIES.items()))
#: Every entity has one of these, and finding them is quick: strings first, then short patterns.
SIGNS = ["@", "AKIA", "y name is ", "ch heiße ", "e m'appelle ", "e llamo ", "еня зовут "]
SECRET_SIGNS = ["password", "token", "secret", "api_key", "api-key", "bearer "]
TITLE_SIGN = re.compile(rf"\b(?:{TITLES})\b")
NUMBER_SIGN = re.compile(r"\d[\d .()-]{6}|:[0-9A-Fa-f]{0,4}:")


class Permutation:
    """A keyed permutation of 0..size-1 that leaves no number in place.

    A Feistel network permutes the next power of four, and numbers outside the
    range go through it again.  Shifting by one between the network and its
    inverse moves every number.
    """

    ROUNDS = 6

    def __init__(self, key: bytes, size: int):
        self.key, self.size = key[:64], size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)

    def mixed(self, i: int, x: int) -> int:
        digest = blake2b(x.to_bytes(self.half // 8 + 1) + self.size.to_bytes(self.size.bit_length() // 8 + 1),
                         key=self.key, salt=bytes([i])).digest()
        return int.from_bytes(digest) & ((1 << self.half) - 1)

    def walk(self, x: int, back: bool) -> int:
        mask = (1 << self.half) - 1
        while True:
            a, b = x >> self.half, x & mask
            for i in range(self.ROUNDS):
                a, b = (b ^ self.mixed(self.ROUNDS - 1 - i, a), a) if back else (b, a ^ self.mixed(i, b))
            x = a << self.half | b
            if x < self.size:
                return x

    def __call__(self, x: int) -> int:
        return self.walk((self.walk(x, False) + 1) % self.size, True)


def permuted(key: bytes, values: list[int], sizes: list[int]) -> list[int]:
    """Permute a number written with one digit per position, each with its own base."""
    size, x = 1, 0
    for v, n in zip(values, sizes, strict=True):
        size, x = size * n, x * n + v
    if size < 2:
        return values
    x = Permutation(key, size)(x)
    out = []
    for n in reversed(sizes):
        x, v = divmod(x, n)
        out.append(v)
    return out[::-1]


def spelled(key: bytes, text: str, alphabet_of: Callable[[int, str], str]) -> str:
    """Permute the characters that have an alphabet among the texts of the same format."""
    places = [(i, a) for i, c in enumerate(text) if c in (a := alphabet_of(i, c))]
    # The format is part of the key, so that formats don't share one sequence.
    form = "".join(map(str, [len(text), *(f"{i}{a[0]}{len(a)}" for i, a in places)]))
    out = list(text)
    moved = permuted(blake2b(form.encode(), key=key[:64]).digest(), [a.index(text[i]) for i, a in places],
                     [len(a) for _, a in places])
    for (i, a), v in zip(places, moved, strict=True):
        out[i] = a[v]
    return "".join(out)


def any_letter(_: int, c: str) -> str:
    return next((a for a in (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in a), "")


def name_letter(_: int, c: str) -> str:
    return next((a for x in NAME_ALPHABETS for a in (x, x.upper()) if c in a), "")


def checksum(digits: str) -> int:
    """The last digit that makes a card number valid after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def card(key: bytes, text: str) -> str:
    """Keep the issuer's first digit, the separators, and whether the last digit is a right checksum."""
    digits = re.sub(r"\D", "", text)
    valid = int(digits[-1]) == checksum(digits[:-1])
    middle = spelled(key, digits[1:-1], any_letter)
    last = checksum(digits[0] + middle)
    if not valid:  # stay as far from the right checksum as the original
        last = (last + int(digits[-1]) - checksum(digits[:-1])) % 10
    new = iter(digits[0] + middle + str(last))
    return re.sub(r"\d", lambda _: next(new), text)


def phone(key: bytes, text: str) -> str:
    """Keep the country code, separators and the exchange 555, which no real number uses."""
    kept = re.match(r"\+\d{1,3}(?=[ .(-])|", text).end()
    spared = {i for m in re.finditer(r"(?<!\d)555(?=[ .-]\d{4}$)", text) for i in range(*m.span())}
    first = re.search(r"\d", text[kept:]).start() + kept
    return spelled(key, text, lambda i, c: "" if i < kept or i in spared else DIGITS[2:] if i == first else DIGITS)


def address(key: bytes, text: str) -> str:
    return ".".join(map(str, permuted(key, [int(x) % 256 for x in text.split(".")], [256] * 4)))


def email(key: bytes, text: str) -> str:
    """A new mailbox; a domain outside the reserved ones is replaced as well."""
    user, _, domain = text.rpartition("@")
    if not re.search(r"(^|\.)example(\.\w+)?$|\.(test|invalid)$", domain):
        domain = spelled(key, domain.rpartition(".")[0], any_letter) + "." + domain.rpartition(".")[2]
    if not any(map(str.isalnum, user)):
        return f"x{user}@{domain}"
    return f"{spelled(key, user, any_letter)}@{domain}"


def secret(key: bytes, text: str) -> str:
    start = re.match(r"[\"']?\s?[=:]\s?[\"']?", text).end()
    value = text[start:]
    in_hex = next((h for h in ("0123456789abcdef", "0123456789ABCDEF") if {*value} <= {*h}), None)
    return text[:start] + spelled(key, value, (lambda i, c: in_hex) if in_hex else any_letter)


def name(key: bytes, text: str) -> str:
    """Given names move within the list of their gender and script; others keep vowels, consonants and capitals."""
    title = TITLE.match(text).group()
    parts = text[len(title):].split(" ")
    out = []
    for part in parts:
        known = next((names for names in GIVEN_NAMES if part in names), None)
        if known:
            part = known[permuted(key, [known.index(part)], [len(known)])[0]]
        else:
            # The permutation is a single cycle, so leaving out the listed names keeps all others distinct.
            part = spelled(key, part, name_letter)
            while any(part in names for names in GIVEN_NAMES):
                part = spelled(key, part, name_letter)
        out.append(part)
    return title + " ".join(out)


def hexadecimal(_: int, c: str) -> str:
    return next((a for a in ("0123456789abcdef", "0123456789ABCDEF") if c in a), "")


REPLACE = {"email": email, "access_key": lambda k, t: t[:4] + spelled(k, t[4:], lambda i, c: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
                                                                   if re.fullmatch("[A-Z2-7]+", t[4:]) else any_letter(i, c)),
           "secret": secret, "ip": address, "card": card, "phone": phone, "name": name,
           "bearer": lambda k, t: spelled(k, t, any_letter), "ip6": lambda k, t: spelled(k, t, hexadecimal),
           "social": lambda k, t: spelled(k, t, any_letter)}


@lru_cache(100_000)
def surrogate(key: str, kind: str, value: str) -> str:
    return REPLACE[kind](blake2b(f"{kind}:{key}".encode()).digest(), value)


def hinted(text: str) -> bool:
    """Whether the text may hold an entity."""
    if any(sign in text for sign in SIGNS) or NUMBER_SIGN.search(text):
        return True
    lower = text.lower()
    if any(sign in lower for sign in SECRET_SIGNS):
        return True
    return any(f"{name} " in text for names in GIVEN_NAMES for name in names) or any(
        title in text for title in TITLES.split("|")) and bool(TITLE_SIGN.search(text))


def found(text: str | None) -> Iterator[tuple[str, str, int, int]]:
    """(kind, value, start, end) of each entity, from left to right."""
    if text and hinted(text):
        for m in FIND.finditer(text):
            if not m.lastgroup.startswith("ip") or valid_address(m.group()):
                yield m.lastgroup, m.group(), *m.span()


def mentions(text: str, hits: list[tuple[str, str, int, int]]) -> Iterator[tuple[str, str, int, int]]:
    """Names of ``hits`` where they stand alone, outside all hits."""
    names = {part for kind, value, *_ in hits if kind == "name" for part in TITLE.sub("", value, count=1).split(" ")}
    if names:
        again = re.compile(rf"\b(?:{'|'.join(sorted(names))})\b")
        for start, end in zip([0, *(h[3] for h in hits)], [*(h[2] for h in hits), len(text)], strict=True):
            for m in again.finditer(text, start, end):
                yield "name", m.group(), *m.span()


def valid_address(text: str) -> bool:
    if ":" in text and len(re.findall("[0-9A-Fa-f]+", text)) < 3:
        return False  # two colons in code, for instance
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def replaced(text: str | None, key: str = DEFAULT_KEY) -> str | None:
    out, at = [], 0
    hits = list(found(text))
    for kind, value, start, end in sorted([*hits, *mentions(text, hits)], key=lambda h: h[2]):
        out += [text[at:start], surrogate(key, kind, value)]
        at = end
    return "".join([*out, text[at:]]) if out else text


def with_surrogates(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """docs with every entity in ``text`` replaced."""
    return docs.withColumn("text", F.pandas_udf(lambda t: t.map(lambda x: replaced(x, key), na_action="ignore"),
                                                "string")("text"))


def entities(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """(kind, value, surrogate), one row per distinct entity of all texts."""
    find = F.pandas_udf(
        lambda t: pd.Series([[{"kind": k, "value": v, "surrogate": surrogate(key, k, v)} for k, v, *_ in found(x)]
                             for x in t]), "array<struct<kind:string,value:string,surrogate:string>>")
    return docs.select(F.explode(find("text")).alias("e")).select("e.*").distinct()


def shared_surrogates(found_entities: DataFrame) -> DataFrame:
    """(kind, surrogate) of two or more entities: none, by construction."""
    return found_entities.groupBy("kind", "surrogate").count().filter("count > 1").select("kind", "surrogate")


def collisions(found_entities: DataFrame) -> DataFrame:
    """Surrogates that two entities share, or that are themselves an entity of the texts."""
    e = found_entities
    shared = shared_surrogates(e)
    real = e.select("kind", "surrogate").join(e.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"])
    return shared.union(real).distinct()


def replace_personal_data(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document with its whole text, entities replaced; fails if two entities would share a surrogate."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    shared = shared_surrogates(entities(docs, key)).limit(5).collect()
    if shared:
        raise ValueError(f"surrogates stand for more than one entity, such as one of kind {shared[0]['kind']}")
    return with_surrogates(docs, key)
