"""Pseudonyms for personal data that keep each value's format.

Numbers, dates, addresses and keys are found by pattern and validated (check
digits, calendar, ranges).  A value is then a number below the count of all
values of its format, and a keyed Feistel network permutes those numbers (Black
and Rogaway, "Ciphers with arbitrary finite domains", 2002).  The result is
another valid value of the same format.  The same value gets the same pseudonym
in every document, different values get different ones, and only the key's
holder can tell them apart or undo it.
"""

from __future__ import annotations

import datetime
import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civitas.llm.texts import add_text_columns

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<secret>(?<![A-Za-z0-9])(?:(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,}|AKIA[0-9A-Z]{16})(?![A-Za-z0-9]))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
  | (?P<ipv6>(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:]|\.\d))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]){11,30})
  | (?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\w/-]|\.\d))
  | (?P<tax>(?<![\w.-])\d{3}\.\d{3}\.\d{3}-\d\d(?![\w-]|\.\d))
  | (?P<social>(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-]|\.\d))
  | (?P<plain>(?<![\w+().-])(?:(?:1-)?\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\d\d[ ]\d{5}-\d{4})(?![\w-]|\.\d))
  | (?P<card>(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w))
  | (?P<phone>(?<![\w+(])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w))
""", re.X | re.A)
#: A text without any of these holds nothing that the pattern finds.
HINT = re.compile(rb"[0-9@]|AKIA")

#: Characters of a bank account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29}
#: A year in brackets, not an area code.
YEAR = re.compile(r"\((?:19|20)\d\d\)", re.A)

#: Groups in which cards are usually printed.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
CARD_RUN = re.compile(r"\d+(?:[ -]\d+){0,18}(?!\w)", re.A)
#: Phones that show their own end: three, three and four digits, or a space after hyphens or dots.
PHONE_OWN = re.compile(r"(?:\+1[ .-]?)?(?:\(\d{3}\)|(?<=[1 .-])\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)", re.A)
PHONE_JOINED = re.compile(r"(?:\+\d{1,3}[ .-]?)?(?:\(\d+\)[ .-]?)?[\d ]*\d(?:[.-]\d+)+(?= )", re.A)


def card_ends(text: str, start: int) -> tuple[list[int], list[int]]:
    """Where a card that starts here can end: in usual groups, and in up to five others (longest first)."""
    usual, other, sizes = [], [], []
    run = CARD_RUN.match(text, start)
    for group in re.finditer(r"\d+", run[0] if run else "", re.A):
        sizes.append(len(group[0]))
        if sum(sizes) > 19 or len(sizes) > 5:
            break
        if sum(sizes) >= 13:
            (usual if len(sizes) == 1 or tuple(sizes) in CARD_GROUPS else other).append(start + group.end())
    return usual, other[::-1]


def phone_ends(value: str) -> list[int]:
    """Where a phone can end: at its own grouping, then from long to short."""
    own = [m.end() for m in (PHONE_OWN.match(value), PHONE_JOINED.match(value))
           if m and len(re.sub(r"^\+\d{1,3}(?!\d)|\D", "", m[0])) >= 9]
    return own + [len(value)] + [m.start() for m in re.finditer(r"(?<=\d)[ .-](?=\d)", value)][::-1]


class Permutation:
    """A keyed permutation of the numbers below any size, and its inverse."""

    def __init__(self, key: bytes):
        self.key = key

    def _turn(self, number: int, size: int, kind: str, sign: int) -> int:
        left = math.isqrt(size - 1) + 1
        right = -(-size // left)
        a, b = divmod(number, right)
        for i in range(ROUNDS)[::sign]:
            half, other = (b, left) if i % 2 == 0 else (a, right)
            digest = blake2b(f"{kind}|{size}|{i}|{half}".encode(), key=self.key, digest_size=32 + size.bit_length() // 8).digest()
            shift = sign * (int.from_bytes(digest) % other)
            if i % 2 == 0:
                a = (a + shift) % left
            else:
                b = (b + shift) % right
        return a * right + b

    def apply(self, number: int, size: int, kind: str = "", sign: int = 1) -> int:
        """The number's image; ``sign`` -1 undoes it.  Results outside the size are
        turned again, which keeps the map one to one."""
        number = self._turn(number, size, kind, sign)
        while number >= size:
            number = self._turn(number, size, kind, sign)
        return number


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def tax_digits(digits: str) -> str:
    """The two check digits that follow the nine digits of a Brazilian tax number."""
    for _ in range(2):
        total = sum(int(d) * weight for d, weight in zip(reversed(digits), range(2, 12)))
        digits += str(-total % 11 % 10)
    return digits[9:]


def iban_digits(country: str, account: str) -> str:
    """The two check digits between the country and the account (ISO 7064)."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def parse_date(value: str) -> tuple[int, str] | None:
    """Day number and style of a date: ISO, or day first, or month first where that
    is the only reading; ``short`` styles have no leading zeros."""
    if value[4] == "-":
        order, parts = "iso", value.split("-")
    else:
        order, parts = "day", re.split("[./]", value)[::-1]
        if int(parts[1]) > 12:
            order, parts = "month", [parts[0], parts[2], parts[1]]
    if min(len(parts[1]), len(parts[2])) == 1:
        if any(x.startswith("0") for x in parts[1:]):
            return None
        order += " short"
    try:
        return datetime.date(*map(int, parts)).toordinal(), order
    except ValueError:
        return None


def write_date(day: int, style: str, like: str) -> str:
    """A date in the style and with the separators of another."""
    date, width = datetime.date.fromordinal(day), 1 if style.endswith("short") else 2
    if style == "iso":
        return date.isoformat()
    parts = [f"{date.day:0{width}}", f"{date.month:0{width}}"][::-1 if style.startswith("month") else 1]
    first, second = re.findall("[./]", like)
    return f"{parts[0]}{first}{parts[1]}{second}{date.year}"


def is_ipv6(value: str) -> bool:
    """An address with a digit, three groups or more, and letters of one case."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall("[^:]+", value)) >= 3 and any(c.isdigit() for c in value) and value in (value.lower(), value.upper())


ALPHABETS = {c: a for a in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in a}


class Pseudonyms:
    """Replaces personal data in texts; ``sign`` -1 turns pseudonyms back."""

    def __init__(self, key: bytes, sign: int = 1):
        self.permutation, self.sign = Permutation(key), sign
        self.replace = lru_cache(100_000)(self._replace)

    def _characters(self, value: str, kind: str, alphabets: dict[str, str] = ALPHABETS) -> str:
        """Permute the characters that have an alphabet; the others stay.

        Up to 40 characters are one number; the rest follows in further numbers.
        """
        out, places = list(value), [i for i, c in enumerate(value) if c in alphabets]
        for start in range(0, len(places), 40):
            chosen = places[start:start + 40]
            number, size = 0, 1
            for i in chosen:
                alphabet = alphabets[value[i]]
                number, size = number * len(alphabet) + alphabet.index(value[i]), size * len(alphabet)
            shape = "".join(alphabets[value[i]][0] for i in chosen)
            number = self.permutation.apply(number, size, f"{kind}{start}{shape}", self.sign)
            for i in reversed(chosen):
                alphabet = alphabets[value[i]]
                number, at = divmod(number, len(alphabet))
                out[i] = alphabet[at]
        return "".join(out)

    def _within(self, value: str, kind: str, valid: Callable[[str], bool], alphabets: dict[str, str] = ALPHABETS) -> str:
        """Permute the characters of a valid value until the result is valid too.

        The permutation's cycle leads back to the value, so this ends, and the
        inverse stops at the value itself.
        """
        value = self._characters(value, kind, alphabets)
        while not valid(value):
            value = self._characters(value, kind, alphabets)
        return value

    def _replace(self, kind: str, value: str) -> str | None:
        """The pseudonym of a value, or null if it is not valid."""
        if kind == "email":
            name, at, domain = value.rpartition("@")
            return self._characters(name, kind) + at + domain
        if kind == "secret":
            if value.startswith("AKIA"):
                return "AKIA" + self._characters(value[4:], kind)
            return self._characters(value, kind, dict.fromkeys("0123456789abcdef", "0123456789abcdef"))
        if kind == "ip":
            parts = [int(x) for x in value.split(".")]
            if max(parts) > 255 or ".".join(map(str, parts)) != value:
                return None
            number = self.permutation.apply(int.from_bytes(bytes(parts)), 1 << 32, kind, self.sign)
            return ".".join(str(x) for x in number.to_bytes(4))
        if kind == "ipv6":
            if not is_ipv6(value):
                return None
            upper = value != value.lower()
            digits = "0123456789ABCDEF" if upper else "0123456789abcdef"
            return self._within(value, kind, lambda x: is_ipv6(x) and (x != x.lower()) == upper, dict.fromkeys(digits, digits))
        if kind == "iban":
            plain = value.replace(" ", "")
            country, check, account = plain[:2], plain[2:4], plain[4:]
            if iban_digits(country, account) != check:
                return None
            account = self._characters(account, kind + country)
            fresh = iter(country + iban_digits(country, account) + account)
            return re.sub("[^ ]", lambda _: next(fresh), value)
        if kind == "date":
            found = parse_date(value)
            if not found or not FIRST_DAY <= found[0] <= LAST_DAY:
                return None
            day, style = found
            while True:
                day = self.permutation.apply(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind, self.sign) + FIRST_DAY
                # Dates that would be read in another style are passed over, so that the way back is clear.
                if parse_date(new := write_date(day, style, value)) == (day, style):
                    return new
        digits = re.sub(r"\D", "", value)
        if kind == "card":
            if luhn_digit(digits[:-1]) != digits[-1]:
                return None
            new = self._characters(digits[:-1], kind)
            new += luhn_digit(new)
        elif kind == "tax":
            if tax_digits(digits[:9]) != digits[9:]:
                return None
            new = self._characters(digits[:9], kind)
            new += tax_digits(new)
        elif kind == "social":
            issued = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", re.A).fullmatch
            if not issued(digits):
                return None
            new = self._within(digits, kind, issued)
        else:
            # The country code stays; equal numbers written differently stay equal.
            code = re.match(r"\+(\d{1,3})(?=[ .(-])|(1)-", value)
            keep = len(code[1] or code[2]) if code else 0
            if not 7 <= len(digits) - keep <= 14 or YEAR.match(value):
                return None
            area = re.match(r"\(\d{4}\)", value)
            new = digits[:keep] + self._within(digits[keep:], "phone", lambda x: not (area and YEAR.match(f"({x[:4]})")))
        fresh = iter(new)
        return re.sub(r"\d", lambda _: next(fresh), value)

    def _first_valid(self, match: re.Match) -> tuple[int, str] | None:
        """End and pseudonym of the value that starts where the match does.

        Cards and phones may have other numbers next to them, which the match then includes.
        """
        kind, text, start = match.lastgroup, match.string, match.start()
        valid = lambda ends, at=start: next(((end, new) for end in ends if (new := self.replace(kind, text[at:end])) is not None), None)
        if kind == "phone":
            return valid([start + end for end in phone_ends(match[0])])
        if kind == "iban":
            run = re.compile(f"(?:[A-Z0-9][ ]?){{{IBAN_LENGTHS.get(match[0][:2], 99) - 1}}}[A-Z0-9](?![A-Za-z0-9])").match(text, start)
            return valid([run.end()] if run else [])
        if kind != "card":
            return valid([match.end()])
        usual, other = card_ends(text, start)
        if found := valid(usual):
            return found
        # A card in usual groups that starts later goes before a chance hit here.
        if any(valid(card_ends(text, start + m.end())[0], start + m.end()) for m in re.finditer("[ -]", match[0])):
            return None
        return valid([match.end(), *other])

    def rewrite(self, text: str) -> tuple[str, Counter]:
        """The text with pseudonyms, and how many values of each kind were replaced."""
        found: Counter = Counter()
        out, done, at = [], 0, 0
        while match := PATTERN.search(text, at):
            if value := self._first_valid(match):
                out += [text[done:match.start()], value[1]]
                done = at = value[0]
                found["phone" if match.lastgroup == "plain" else match.lastgroup] += 1
            else:
                at = match.start() + 1 if match.lastgroup in ("card", "phone", "iban") else match.end()
        return "".join([*out, text[done:]]), found


@lru_cache(4)
def _writer(key: bytes, sign: int) -> Pseudonyms:
    return Pseudonyms(key, sign)


def pseudonymise(spark: SparkSession, docs: DataFrame, key: bytes, *, text: str = "text", undo: bool = False) -> DataFrame:
    """Rewrite the personal data in a text column; ``undo`` restores it.

    ``key`` is 16 to 64 secret bytes; whoever holds it can undo the pseudonyms.
    Adds ``replaced``, a map from kind (email, secret, ip, ipv6, iban, date, tax, social, card,
    phone) to the number of values; an input column of this name is replaced.  A null text stays
    null with an empty map.
    """
    shared = spark.sparkContext.broadcast(key)
    kinds = T.MapType(T.StringType(), T.LongType())

    def rewrite(texts: list[bytes | None], _) -> list[pa.Array]:
        writer = _writer(shared.value, -1 if undo else 1)
        done = [writer.rewrite(t.decode(errors="replace")) if t and HINT.search(t) else (t, {}) for t in texts]
        return [pa.array([t.decode(errors="replace") if isinstance(t, bytes) else t for t, _ in done], pa.string()),
                pa.array([sorted(n.items()) for _, n in done], pa.map_(pa.string(), pa.int64()))]

    out = add_text_columns(docs, text, [T.StructField(text, T.StringType()), T.StructField("replaced", kinds)], rewrite)
    return out.select(*docs.drop("replaced").columns, "replaced")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key is the session's ``spark.civitas.pseudonyms.key`` (hexadecimal).  Without
    it every run draws a new one, and pseudonyms are only linked within the run.
    """
    import secrets

    key = spark.conf.get("spark.civitas.pseudonyms.key", None)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(spark, docs, bytes.fromhex(key) if key else secrets.token_bytes(32))
