"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone numbers, mail addresses, network addresses, access tokens
and dates are found by their form and checked (check digits, octets, calendar). A keyed
Feistel network permutes each valid value within its own format, so the pseudonym is valid
too, the same value gets the same pseudonym in every document, and who holds the key can
turn it back.

Values may stand side by side. Where a form could take in the start of the next value, the
lengths of account and phone numbers by country tell where it ends; where those vary, it ends
before the next valid value, and else takes in all that fits. What fails its check is searched
again for shorter and other values.

Defined results: a null text stays null; texts without such values are unchanged; numbers
that fail their check are left alone; every other column passes through. Five or more groups
of four digits can hold a card number in two places: the first valid one is taken, and turning
back may then find the other.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelbase.llm.batches import with_columns

# Who knows the key can turn pseudonyms back. Spark hides settings of this name in its logs.
KEY_SETTING = "spark.reelbase.pseudonyms.secret"
ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1)
DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = "0123456789abcdef"
# Characters of an account number (IBAN) by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
# Digits after the country code where all phone numbers of a country have equally many.
PHONE_DIGITS = {8: "45|47|65|852", 9: "27|31|33|34|40|41|48|61|351|380|420|421",
                10: "1|7|30|44|52|90|91"}
EXACT_PHONE = re.compile(r"\+\d{9,15}(?!\d)|" + "|".join(
    rf"\+(?:{codes})(?=\D)(?:[ .-]?\(0\))?(?:[ .()-]{{0,2}}\d){{{n}}}(?!\d)"
    for n, codes in PHONE_DIGITS.items()))

# The country code of a number written without blanks, where its length tells it.
WHOLE_PHONE = re.compile("|".join(
    rf"\+(?:{codes})(?=\d{{{n}}}(?!\d))" for n, codes in PHONE_DIGITS.items()))


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0..size-1: a Feistel network, repeated while out of range."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    width = -(-half // 8)

    def mixed(number: int, side: int) -> int:
        seed = key + number.to_bytes(1, "big") + side.to_bytes(width, "big")
        return int.from_bytes(hashlib.shake_128(seed).digest(width), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ mixed(i, left), left
            else:
                left, right = right, left ^ mixed(i, right)
        value = left << half | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, back: bool = False,
                       alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Permute digits among digits and letters among letters of their case."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    value, size = 0, 1
    for i, alphabet in places:
        value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
    if size == 1:
        return text
    value, out = permute(value, size, key + str(len(places)).encode(), back), list(text)
    for i, alphabet in reversed(places):
        value, digit = divmod(value, len(alphabet))
        out[i] = alphabet[digit]
    return "".join(out)


def luhn_sum(digits: str) -> int:
    """Weighted digit sum of a card number; a multiple of 10 if the number is valid."""
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4")
               for i, d in enumerate(reversed(digits)))


def card(text: str, key: bytes, back: bool) -> str | None:
    """Digits but the last are permuted; the last is the check digit."""
    digits = re.sub(r"\D", "", text)
    if luhn_sum(digits) % 10 or not 13 <= len(digits) <= 19:
        return None
    body = permute_characters(digits[:-1], key, back)
    new = iter(body + str(-luhn_sum(body + "0") % 10))
    return "".join(next(new) if c.isdigit() else c for c in text)


def iban(text: str, key: bytes, back: bool) -> str | None:
    """Country stays; the account part is permuted and the check digits follow from it."""
    compact = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(compact) <= 34 or number(compact[4:] + compact[:4]) % 97 != 1:
        return None
    account = permute_characters(compact[4:], key, back)
    check = 98 - number(account + compact[:2] + "00") % 97
    new = iter(f"{compact[:2]}{check:02d}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def network_address(text: str, key: bytes, back: bool) -> str | None:
    octets = [int(o) for o in text.split(".")]
    if max(octets) > 255:
        return None
    value = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def long_network_address(text: str, key: bytes, back: bool) -> str | None:
    """All 128 bits are permuted, written as short or as long as the address was."""
    try:
        old = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    new = ipaddress.IPv6Address(permute(int(old), 1 << 128, key, back))
    new_text = new.exploded if len(text) == 39 else new.compressed
    return new_text.upper() if text != text.lower() else new_text


def mail_address(text: str, key: bytes, back: bool) -> str:
    """The name before the @ is permuted; the host stays."""
    name, host = text.rsplit("@", 1)
    return f"{permute_characters(name, key + host.lower().encode(), back)}@{host}"


def date(order: str) -> Callable[[str, bytes, bool], str | None]:
    """Days of 1900 to 2099 are permuted; ``order`` names the parts, as in ``ymd``."""
    def change(text: str, key: bytes, back: bool) -> str | None:
        parts = dict(zip(order, map(int, re.findall(r"\d+", text))))
        try:
            day = (datetime.date(parts["y"], parts["m"], parts["d"]) - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        new = FIRST_DAY + datetime.timedelta(permute(day, DAYS, key, back))
        values = iter([f"{new.year:04d}" if p == "y" else f"{new.month if p == 'm' else new.day:02d}"
                       for p in order])
        return re.sub(r"\d+", lambda _: next(values), text)
    return change


def phone(text: str, key: bytes, back: bool) -> str | None:
    """The country code stays; all other digits are permuted."""
    if not 9 <= len(re.findall(r"\d", text)) <= 15:
        return None
    code = re.match(r"\+\d{1,3}(?=\D)", text) or WHOLE_PHONE.match(text)
    at = code.end() if code else 0
    return text[:at] + permute_characters(text[at:], key, back)


def social_number(text: str, key: bytes, back: bool) -> str | None:
    """Numbers whose area, group or serial is impossible are no such numbers."""
    valid = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch
    if not valid(text):
        return None
    while not valid(text := permute_characters(text, key, back)):
        pass
    return text


def access_token(text: str, key: bytes, back: bool) -> str:
    """Hexadecimal characters are permuted in the case that the token is written in."""
    alphabet = HEX if text.islower() or text.isdigit() else HEX.upper()
    return permute_characters(text, key, back, (alphabet,))


# Kinds of personal data: name, form, and the change within the format (None: not valid).
KINDS: list[tuple[str, str, Callable[[str, bytes, bool], str | None]]] = [
    ("mail", r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mail_address),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", iban),
    ("token", r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,})\b", access_token),
    ("key", r"(?<![A-Za-z0-9])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{16,}(?![A-Za-z0-9])", permute_characters),
    ("address6", r"(?<![\w:.])(?=[0-9A-Fa-f]*:[0-9A-Fa-f]*:)[0-9A-Fa-f:]{3,39}(?![\w:.])", long_network_address),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", network_address),
    ("day_ymd", r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])", date("ymd")),
    ("day_dmy", r"(?<![\d.])\d\d\.\d\d\.\d{4}(?!\.?\d)", date("dmy")),
    ("day_mdy", r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])", date("mdy")),
    ("social", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", social_number),
    ("card", r"(?<!\d)(?:\d{4}[ -]\d{4}(?:[ -]\d{4}){2}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)", card),
    ("phone", r"(?<!\d)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
              r"|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])", phone),
]
FORM = re.compile("|".join(f"(?:{form})" for _, form, _ in KINDS))
FORMS = [(name, re.compile(form), change) for name, form, change in KINDS]
# Every form holds one of these; most texts have none and are passed on after this search.
SIGN = re.compile(r"[0-9@]")


def account_ends(text: str, start: int, end: int) -> list[int]:
    """Where an account number may end: by its country's length, or else with the whole form."""
    length = ACCOUNT_LENGTHS.get(text[start:start + 2])
    blanks = [i for i in range(start, end) if text[i] == " "]
    return [i for i in blanks if len(text[start:i].replace(" ", "")) == length] + [end]


def phone_ends(text: str, start: int, end: int, key: bytes, back: bool) -> list[int]:
    """Where a phone number may end: by its country's length, or else before the next value."""
    if exact := EXACT_PHONE.match(text, start):
        return [exact.end()]
    if text[start] != "+":
        return [end]
    blanks = [i for i in range(start, end) if text[i] == " "]
    last = next((i for i in blanks if value_at(text, i + 1, key, back)), end)
    return [last, *(i for i in reversed(blanks) if i < last)]


def value_at(text: str, start: int, key: bytes, back: bool) -> tuple[int, str] | None:
    """End and replacement of the valid value that starts at a place, if there is one."""
    for kind, form, change in FORMS:
        if match := form.match(text, start):
            ends = [match.end()]
            if kind == "iban":
                ends = account_ends(text, start, match.end())
            elif kind == "phone":
                ends = phone_ends(text, start, match.end(), key, back)
            for end in ends:
                # Dates share a key, so that one day has one pseudonym in every notation.
                new = change(text[start:end], key + kind.partition("_")[0].encode(), back)
                if new is not None:
                    return end, new
    return None


def pseudonymise(text: str | None, key: bytes, back: bool = False) -> str | None:
    """``text`` with each valid value replaced; ``back`` restores the values."""
    if not text or not SIGN.search(text):
        return text
    out, done, at = [], 0, 0
    while match := FORM.search(text, at):
        start = match.start()
        at = start + 1
        if found := value_at(text, start, key, back):
            at, new = found
            out += [text[done:start], new]
            done = at
    return "".join([*out, text[done:]])


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``KEY_SETTING``; unset, a random one for this session."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text",
                  back: bool = False) -> DataFrame:
    """``docs`` with the personal data of a text column replaced; columns keep their order."""
    secret = hashlib.blake2b(key.encode()).digest()

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([pseudonymise(t, secret, back) for t in texts.to_pylist()], pa.string())]

    return with_columns(docs, text_col, [T.StructField(text_col, T.StringType())],
                        compute).select(*docs.columns)
