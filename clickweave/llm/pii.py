"""Replace personal data by surrogates of the same kind and format.

E-mail addresses, phone, card, bank account and social security numbers, IP
addresses, access tokens and person names are found in each text and replaced.  A surrogate is a keyed
permutation of the original within its format: as many letters and digits in
the same places, a valid check digit where there was one, a public address for
a public address, a given name of the same gender and script.

A permutation never gives two entities the same surrogate and never returns the
entity itself, in one text or in the whole corpus.  The same entity gets the same surrogate
everywhere.  So tasks need no table of entities between them.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.names import GIVEN_NAMES, NOT_FAMILY, OPENERS, PLACES, TITLES, TITLES_AMONG_NOUNS, TWO_FAMILIES, WORDS_TOO
from clickweave.sources.tables import read_table

KEY_SETTING = "spark.clickweave.surrogateKey"
_ROUNDS = 6

_GIVEN = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
#: Endings of surnames that tell the bearer's gender; they stay.
_GENDERED = re.compile("(?:ова|ева|ёва|ина|ская|ов|ев|ёв|ин|ский)$")

_DIGITS, _HEX = ("0123456789",), ("0123456789abcdef",)
_PLAIN = ("0123456789", "abcdefghijklmnopqrstuvwxyz")
#: Letters that may stand in for each other in a name.
_SOUNDS = ("aeiou", "bcdfghjklmnpqrstvwxz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ")

_UPPER, _LOWER = "A-ZÀ-ÖØ-ÞŁŚŻŽŠČŘĐİŞΑ-ΩΆΈΉΊΌΎΏА-ЯЁ", "a-zß-öø-ÿāăąćčďđēęěğīıłńňōőřśşšťūůűźżžα-ωά-ώа-яё"
#: A capitalised word such as ``Anna``, ``McDonald``, ``O'Brien`` or ``Schmidt-Weber``.
_NAME = re.compile(rf"(?<!\w)[{_UPPER}](?:['’][{_UPPER}])?[{_LOWER}]+(?:-?[{_UPPER}][{_LOWER}]+)*(?!\w)")
_TITLE = re.compile(rf"(?<!\w)(?:(?P<nouns>{'|'.join(TITLES_AMONG_NOUNS)})|{'|'.join(TITLES)}|M(?=\.))\.?[ \xa0]")
#: What may stand between the names of one person: initials and particles.
_BETWEEN = re.compile(rf"[ \xa0](?:[{_UPPER}]\.?[ \xa0])*(?:(?:(?:von|van)(?: de[mnr])?|de(?: l[ao]s?)?|du|del|della|di|da|dos|bin|ibn|ten|ter) |d['’]|al-)?")
_ANY = re.compile("[0-9@]")
_IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
#: No number ends inside a word or a dotted number, or takes the start of an address that follows it.
_END, _GAP = r"(?!\w|\.\d)", rf"(?:\.|[ -](?!{_IP}))"
_ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})"
    r"|(?P<token>(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))"
    # Keys of usual services, and signed web tokens of three parts.
    r"|(?P<secret>(?-i:(?<![0-9A-Za-z])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|AIza[\w-]{35}|xox[abprs]-[0-9A-Za-z-]{10,}"
    r"|sk-[\w-]{20,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})(?![0-9A-Za-z])))"
    r"|(?P<account>(?-i:(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])))"
    r"|(?P<ip6>(?<![\w:.])[0-9a-f]{1,4}(?::{1,2}[0-9a-f]{1,4}){2,7}(?:::)?(?![\w:]|\.\d))"
    r"|(?P<ssn>(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]|\.\d))"
    rf"|(?P<ip>(?<![\d.]){_IP})"
    rf"|(?P<phone>(?<![\w+])(?:(?:\+\d{{1,3}}[ .-]?)?\(\d{{2,4}}\)[ .-]?\d{{2,4}}|(?:\+\d{{1,3}}[ .-]?\d|[2-9])\d\d[ .-]\d{{3}}){_GAP}\d{{2,4}}(?:{_GAP}\d{{2,4}})?{_END}"
    # Digits in pairs, as in 06 12 34 56 78, +33 (0)6 12 34 56 78, 0171 12 34 56 7 or 91 234 56 78.
    rf"|(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(0\)[ .-]?)?\d{{1,3}}(?:{_GAP}\d\d){{3,4}}(?:{_GAP}\d)?{_END}"
    rf"|(?<![\w+.-])0[1-9]\d{{0,3}}(?:{_GAP}\d\d){{3,4}}(?:{_GAP}\d)?{_END}"
    rf"|(?<![\w+.-])[6-9]\d{{1,2}}(?:{_GAP}\d{{2,3}})(?:{_GAP}\d\d){{2}}{_END}"
    rf"|(?<![\w+])\+\d{{1,3}}(?:(?:{_GAP})?\d{{2,4}}){{2,5}}{_END})"
    r"|(?P<card>(?<![\w.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]|\.\d))", re.IGNORECASE)


def _shuffle(value: int, size: int, key: bytes, forward: bool) -> int:
    """A Feistel network over ``range(size)``, or its inverse."""
    side = isqrt(size - 1) + 1
    mix = lambda r, half: int.from_bytes(blake2b(b"%d,%d,%d" % (size, r, half), key=key).digest(), "big")
    while True:
        left, right = divmod(value, side)
        for r in range(_ROUNDS) if forward else reversed(range(_ROUNDS)):
            if forward:
                left, right = right, (left + mix(r, right)) % side
            else:
                left, right = (right - mix(r, left)) % side, left
        value = left * side + right
        if value < size:
            return value


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of ``range(size)`` that moves every number (if there are two)."""
    return _shuffle((_shuffle(value, size, key, False) + 1) % size, size, key, True)


def recode(text: str, classes: tuple[str, ...], key: bytes) -> str:
    """Replace each character that belongs to a class by one of its class; case and the rest stay."""
    places = [(i, c, c.index(ch)) for i, ch in enumerate(text.lower()) for c in classes if ch in c] \
        if len(text.lower()) == len(text) else []
    size = value = 0
    for _, c, at in places:
        size, value = (size or 1) * len(c), value * len(c) + at
    if size < 2:
        return text
    value, out = permute(value, size, key), list(text)
    for i, c, _ in reversed(places):
        value, at = divmod(value, len(c))
        out[i] = c[at].upper() if text[i].isupper() else c[at]
    return "".join(out)


#: First digits of the card networks.
_CARD_START = re.compile("4|5[0-9]|6|3[04-9]|2[2-7]")


def _luhn(digits: str) -> int:
    """The digit that makes the Luhn sum of ``digits`` and it a multiple of ten."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _put_digits(text: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    # Without gaps, only the check digit tells a card from any other long number.
    if not _CARD_START.match(digits) or (digits == text and _luhn(digits[:-1]) != int(digits[-1])):
        return None
    body = digits[0] + recode(digits[1:-1], _DIGITS, key)  # the first digit names the network
    return _put_digits(text, body + str((_luhn(body) + int(digits[-1]) - _luhn(digits[:-1])) % 10))


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)(?:[ .-]?\(0\))?|0(?=\d)|", text)[0]  # with the 0 before national numbers
    return country + _put_digits(text[len(country):], recode(re.sub(r"\D", "", text[len(country):]), _DIGITS, key))


def _private(ip: int) -> bool:
    return ip >> 24 in (0, 10, 127) or ip >> 20 == 0xAC1 or ip >> 16 == 0xC0A8 or ip >> 28 >= 14


def _ip(text: str, key: bytes) -> str:
    ip = start = int.from_bytes(bytes(map(int, text.split("."))), "big")
    while True:
        ip = permute(ip, 1 << 32, key) if not _private(start) else ip & ~0xFFFF | permute(ip & 0xFFFF, 1 << 16, key)
        if _private(ip) == _private(start):
            return ".".join(map(str, ip.to_bytes(4, "big")))


def _ip6(text: str, key: bytes) -> str | None:
    try:
        ip = IPv6Address(text)
    except AddressValueError:
        return None
    rest = (1 << 112) - 1  # the first group tells what kind of address it is
    return str(IPv6Address(int(ip) & ~rest | permute(int(ip) & rest, rest + 1, key))) if re.search(r"\d", text) else None


def _account(text: str, key: bytes) -> str | None:
    """An international account number with check digits of its own; NULL if the original's are wrong."""
    plain = text.replace(" ", "")
    check = lambda body: 98 - int("".join(str(int(c, 36)) for c in f"{body}{plain[:2]}00")) % 97
    if check(plain[4:]) != int(plain[2:4]):
        return None
    body = recode(plain[4:], _PLAIN, key)
    rest = iter(f"{plain[:2]}{check(body):02d}{body}")
    return "".join(c if c == " " else next(rest) for c in text)


def _secret(text: str, key: bytes) -> str:
    return text[:4] + recode(text[4:], _PLAIN, key)


def _email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    site, _, top = host.rpartition(".")
    return f"{recode(name, _PLAIN, key + b'name')}@{recode(site, _PLAIN, key + b'site')}.{top}"


def _given(name: str, key: bytes) -> str:
    names = GIVEN_NAMES[_GIVEN[name]]
    return names[permute(names.index(name), len(names), key)]


def _family(name: str, key: bytes) -> str:
    ending = _GENDERED.search(name[1:])
    stem = len(name) - len(ending[0]) if ending else len(name)
    return recode(name[:stem], _SOUNDS, key) + name[stem:]


#: Surrogates by kind; None if the text is not of that kind after all.
MAKERS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "token": lambda t, k: recode(t, _HEX, k), "secret": _secret, "account": _account, "ip": _ip, "ip6": _ip6,
    "ssn": lambda t, k: recode(t, _DIGITS, k), "phone": _phone, "card": _card}


#: What stands before a word inside a sentence; any word may begin with a capital after something else.
_INSIDE = re.compile(r"[\w,;][ \xa0]\(?$")


def _known(name: str) -> bool:
    return name in _GIVEN or name.partition("-")[0] in _GIVEN


def _people(text: str) -> tuple[set[str], set[str]]:
    """Given names and family names of the people in a text."""
    names = list(_NAME.finditer(text))
    titled = {m.end(): not m["nouns"] for m in _TITLE.finditer(text)}
    given, family = set(), set()

    def follows(i: int) -> str | None:
        """The name after the ``i``-th, if it belongs to the same person."""
        if i + 1 < len(names) and _BETWEEN.fullmatch(text, names[i].end(), names[i + 1].start()):
            return names[i + 1][0] if names[i + 1][0] not in NOT_FAMILY else None
        return None

    for i, m in enumerate(names):
        name, title = m[0], titled.get(m.start())
        if _known(name):
            if name in OPENERS and title is None and not text[:m.start()][-2:-1].isalnum():
                continue
            after = follows(i)
            if name in WORDS_TOO and after in PLACES:
                continue
            if after or title is not None or (name not in WORDS_TOO and _INSIDE.search(text, max(0, m.start() - 3), m.start())):
                given.add(name)
            if after and not _known(after):
                family.add(after)
                second = follows(i + 1) if name in TWO_FAMILIES else None
                if second and not _known(second):
                    family.add(second)
        elif title is not None and name not in NOT_FAMILY and name not in TITLES:
            family.add(name)
            after = follows(i) if title else None
            if after and not _known(after):
                family.add(after)
    return given, family


def _replace_people(text: str, key: bytes, kinds: list[str]) -> str:
    given, family = _people(text)
    if not given and not family:
        return text
    last = -1

    def surrogate(name: str) -> str | None:
        if name in given:
            return "-".join(_given(n, key) if n in _GIVEN else _family(n, key) for n in name.split("-"))
        return _family(name, key) if name in family else None

    def person(m: re.Match) -> str:
        nonlocal last
        new = surrogate(m[0])
        if new is None and m[0].endswith("s"):  # a genitive without an apostrophe
            new = surrogate(m[0][:-1])
            new = new and new + "s"
        if new is None:
            return m[0]
        if last < 0 or not _BETWEEN.fullmatch(text, last, m.start()):
            kinds.append("person")
        last = m.end()
        return new
    return _NAME.sub(person, text)


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kind of each entity replaced.

    A person is known by a common given name or a title.  Given and family
    names are replaced wherever they stand, alone too.  A given name that the text
    has only alone counts if it stands inside a sentence and is not also a word.
    Long numbers, and bank accounts, count only if their check digits are right.
    """
    kinds: list[str] = []
    if _ANY.search(text):
        def surrogate(m: re.Match) -> str:
            kind = next(k for k in MAKERS if m[k])
            new = MAKERS[kind](m[0], key)
            if new is None:
                return m[0]
            kinds.append(kind)
            return new
        text = _ENTITY.sub(surrogate, text)
    return _replace_people(text, key, kinds), kinds


def with_surrogates(text: Column, key: bytes) -> Column:
    """``text`` and ``kinds`` of :func:`replace_entities` for a text column; NULL stays NULL."""

    @F.pandas_udf("text string, kinds array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        done = [(None, []) if t is None else replace_entities(t, key) for t in texts]
        return pd.DataFrame(done, columns=["text", "kinds"], index=texts.index)

    return run(text)


def surrogate_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.clickweave.surrogateKey``, or a new random one.

    Surrogates agree between runs only if the setting is the same.
    """
    return spark.conf.get(KEY_SETTING, secrets.token_hex(16)).encode()[:48]


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text column; all other columns stay.

    NULL and empty texts stay as they are; repeated rows get the same text.
    """
    return docs.withColumn(text_col, with_surrogates(F.col(text_col), key)["text"])


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as ``doc_id, text, kinds``: text with surrogates, and the kinds of entities replaced."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", with_surrogates(F.col("text"), surrogate_key(spark)).alias("out")).select("doc_id", "out.*")
