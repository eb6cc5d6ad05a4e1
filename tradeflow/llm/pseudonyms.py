"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their validity check, dates, addresses and secrets are permuted by a keyed
Feistel network inside their own format: a card number becomes another valid card number of
the same length, a date another date in the same notation. Equal values get equal pseudonyms
in every document, so records stay linked, and the holder of the key can reverse them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LONGEST = 64  # characters that are permuted together; a hash must cover half of them
FIRST_DAY = date(1900, 1, 1)
DAYS = (date(2100, 1, 1) - FIRST_DAY).days

# Kinds of personal data in order of precedence, with the shape each has in a text.
SHAPES = {
    # Mailbox and labels have the lengths that the standards allow, so no long word is read again and again.
    "email": r"[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9][A-Za-z0-9-]{0,62}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,63}",
    "secret": r"(?i:token|secret|password|passwd|api[_-]?key)\s*[=:]\s*[\"'][^\s\"']{6,}[\"']|\bAKIA[0-9A-Z]{16}\b|\b[0-9a-fA-F]{32,64}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9][./][01][0-9][./](?:19|20)[0-9]{2})\b",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])",
    "card": r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,40}(?![\w-])",  # with numbers that stand beside it
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])|(?<!\w)\+[0-9]{8,15}(?!\w)",
}
FINDER = re.compile("|".join(f"(?P<{kind}>{shape})" for kind, shape in SHAPES.items()))
AFTER_CARD = re.compile("|".join(f"(?P<{kind}>{SHAPES[kind]})" for kind in ("ssn", "phone")))
PRINTED = re.compile(r"[0-9]{4}(?:[ -][0-9]{4}){2}(?:[ -][0-9]{1,4}){1,2}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}")  # groups of a card number
USUAL_PHONE = re.compile(r"\+.*|.*\(.*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}")
PHONE_CUE = re.compile(r"(?i:\b(?:tel|telephone|phone|call|fax|mobile|cell|ring)\b)[^0-9\n]{0,20}$")
SEPARATED = re.compile(r"[ \t\n,;|-]+[0-9]")
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[0-9]|6")  # first digits of payment cards
NUMBER = re.compile(r"[0-9]+|.", re.S)
BESIDE = 40  # characters looked at on both sides of a number
HINT = re.compile(r"[0-9@]|[\"'][^\s\"']{6,}[\"']")


def feistel(value: int, left: int, right: int, key: bytes, kind: str) -> int:
    """A keyed permutation of range(left * right); each half is shifted by a hash of the other."""
    a, b = divmod(value, right)
    for turn in range(ROUNDS):
        half = blake2b(f"{kind} {left} {right} {turn} {b if turn % 2 == 0 else a}".encode(), key=key, digest_size=32)
        shift = int.from_bytes(half.digest(), "big")
        if turn % 2 == 0:
            a = (a + shift) % left
        else:
            b = (b + shift) % right
    return a * right + b


def permute(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid members of range(size): it walks on until it meets one."""
    left = 1
    while left * left < size:
        left *= 2
    right = -(-size // left)
    moved = feistel(value, left, right, key, kind)
    while moved >= size or not valid(moved):
        moved = feistel(moved, left, right, key, kind)
    return moved


def permute_characters(text: str, key: bytes, kind: str, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Permute digits among digits and letters among letters, keeping case and everything else.

    Each LONGEST characters are a value of their own: the work would grow with the square of a value's length.
    """
    if len(text) > LONGEST:
        parts = range(0, len(text), LONGEST)
        return "".join(permute_characters(text[at : at + LONGEST], key, f"{kind} {at}" if at else kind, letters) for at in parts)
    size, value, places = 1, 0, []
    for k, c in enumerate(text):
        alphabet = "0123456789" if c in "0123456789" else letters if c.lower() in letters else ""
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c.lower()), size * len(alphabet)
            places.append((k, alphabet))
    moved, out = permute(value, size, key, kind), list(text)
    for k, alphabet in reversed(places):
        moved, digit = divmod(moved, len(alphabet))
        out[k] = alphabet[digit].upper() if text[k].isupper() else alphabet[digit]
    return "".join(out)


def check_digit(digits: str) -> int:
    """The Luhn digit that completes `digits`."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        doubled = int(c) * (2 if k % 2 == 0 else 1)
        total += doubled - 9 if doubled > 9 else doubled
    return -total % 10


def fill(template: str, digits: str) -> str:
    """Put new digits in the places of the old ones."""
    following = iter(digits)
    return "".join(next(following) if c.isdigit() else c for c in template)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(digits) > 19 or check_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card'):0{len(digits) - 1}d}"
    return fill(text, body + str(check_digit(body)))


def card_runs(text: str) -> list[tuple[int, int]]:
    """Where valid card numbers stand among other numbers, from left to right.

    A run takes whole groups of digits, of which only the last may have fewer than four: a table
    of short numbers would else be full of chance hits. Of runs that overlap, one that begins
    like the cards of the large issuers goes first, then the leftmost and longest.
    """
    groups = [group.span() for group in re.finditer("[0-9]+", text)]
    valid = []
    for k, (start, _) in enumerate(groups):
        digits = ""
        for a, b in groups[k:]:
            digits += text[a:b]
            if 13 <= len(digits) <= 19 and check_digit(digits[:-1]) == int(digits[-1]):
                valid.append((digits[0] not in "3456", start, -b))
            if b - a < 4 or len(digits) >= 19:
                break
    runs: list[tuple[int, int]] = []
    for _, start, end in sorted(valid):
        if all(-end <= a or b <= start for a, b in runs):
            runs.append((start, -end))
    return sorted(runs)


def iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    value = lambda s: int("".join(str(int(c, 36)) for c in s))
    if value(plain[4:] + plain[:4]) % 97 != 1:
        return None
    account = permute_characters(plain[4:], key, f"iban {plain[:2]}")
    moved = iter(f"{plain[:2]}{98 - value(account + plain[:2] + '00') % 97:02d}{account}")
    return "".join(c if c == " " else next(moved) for c in text)


def ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    moved = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def day(text: str, key: bytes) -> str | None:
    iso = "-" in text
    year, month, number = (int(x) for x in (text.split("-") if iso else re.split(r"[./]", text)[::-1]))
    try:
        old = date(year, month, number)
    except ValueError:
        return None
    new = FIRST_DAY + timedelta(permute((old - FIRST_DAY).days, DAYS, key, "date"))
    return new.isoformat() if iso else new.strftime(f"%d{text[2]}%m{text[5]}%Y")


def digits_only(kind: str) -> Callable[[str, bytes], str]:
    """Permute the digits of a number but not its country code, and let no group begin anew with 0."""

    def move(text: str, key: bytes) -> str:
        code = re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)
        head = code[0] if code else ""
        digits = re.sub(r"\D", "", text[len(head) :])
        floor = 10 ** (len(digits) - 1) if digits[0] != "0" else 0
        moved = permute(int(digits), 10 ** len(digits), key, kind, lambda x: (x >= floor) if floor else x < 10 ** (len(digits) - 1))
        return head + fill(text[len(head) :], f"{moved:0{len(digits)}d}")

    return move


def secret(text: str, key: bytes) -> str:
    """Permute the secret itself, not the name before it; hexadecimal stays hexadecimal."""
    named = re.match(r"(?s)([^=:]*[=:]\s*[\"'])(.*)([\"'])$", text)
    head, value, tail = named.groups() if named else ("", text, "")
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    return head + permute_characters(value, key, "secret", letters) + tail


def email(text: str, key: bytes) -> str:
    """Permute the mailbox and the host's name; the last label stays."""
    name, _, last = text.rpartition(".")
    return permute_characters(name, key, "email") + "." + last


MOVES: dict[str, Callable[[str, bytes], str | None]] = {
    "email": email, "secret": secret, "iban": iban, "date": day, "ip": ip, "card": card, "ssn": digits_only("ssn"), "phone": digits_only("phone"),
}


@lru_cache(100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a found value, or None where the value fails its validity check."""
    return MOVES[kind](value, key)


def beside_numbers(text: str, start: int, end: int) -> bool:
    """Whether a number stands next to a place of the text with nothing but separators between, as in a table."""
    near = text[max(0, start - 4) : start][::-1], text[end : end + 4]
    return any(SEPARATED.match(side) for side in near)


def joined_groups(text: str, start: int, end: int) -> int:
    """Groups of four digits that continue a card number to the left and right with its own separator."""
    separator = next(c for c in text[start:end] if not c.isdigit())
    more = re.compile(f"(?:{separator}[0-9]{{4}}(?![0-9]))*")
    return sum(len(more.match(side)[0]) // 5 for side in (text[max(0, start - BESIDE) : start][::-1], text[end : end + BESIDE]))


def stands_alone(text: str, kind: str, start: int, end: int) -> bool:
    """Whether digits in groups are a phone or card number, and no cells of a table of numbers.

    A phone number in no usual notation needs a word for phone before it, or no number beside it. A card
    number in groups of four may have one more such group beside it, or two if it begins like an issuer's.
    """
    found = text[start:end]
    if kind == "phone":
        return bool(USUAL_PHONE.fullmatch(found) or PHONE_CUE.search(text[max(0, start - BESIDE) : start])) or not beside_numbers(text, start, end)
    if kind == "card" and not found.isdigit():
        return joined_groups(text, start, end) <= (2 if ISSUERS.match(found) else 1)
    return True


def find_values(text: str, key: bytes, at: int, end: int) -> Iterator[tuple[int, int, str, str]]:
    """Valid values between two places of a text: (start, end, kind, pseudonym)."""
    while match := FINDER.search(text, at, end):
        kind, start, at = match.lastgroup, match.start(), match.end()
        new = pseudonym(kind, match[0], key)
        if new is not None and stands_alone(text, kind, start, at):
            yield start, at, kind, new
        elif kind == "card":
            runs = [(start + a, start + b) for a, b in card_runs(match[0]) if stands_alone(text, kind, start + a, start + b)]
            reached = start
            for a, b in runs:
                yield from find_values(text, key, reached, a)
                yield a, b, kind, pseudonym(kind, text[a:b], key)
                reached = b
            if runs:
                at = reached
            elif not PRINTED.fullmatch(match[0]):  # several numbers, so any may be a value of its own
                other = AFTER_CARD.match(text, start, end)
                if other and stands_alone(text, other.lastgroup, start, other.end()):
                    at = other.end()
                    yield start, at, other.lastgroup, pseudonym(other.lastgroup, other[0], key)
                else:
                    at = NUMBER.match(text, start).end()
        elif kind == "phone":
            at = NUMBER.match(text, start).end()


def hide(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every valid value replaced, and how many of each kind there were."""
    counts: dict[str, int] = {}
    parts, reached = [], 0
    for start, end, kind, new in find_values(text, key, 0, len(text)):
        parts += [text[reached:start], new]
        reached = end
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*parts, text[reached:]]), counts


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in `text_col`; all other columns stay, and `pii_counts` (kind to number) is added.

    A column `pii_counts` that `docs` has already is replaced.

    Covers e-mail and IP addresses, card and account numbers, phone and social security
    numbers, dates, and quoted secrets. A null text stays null and has no counts.
    """
    secret_key = blake2b(key.encode(), digest_size=32).digest()
    out = "pii_counts"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, max(1, len(batch)), 1000):
                rows = batch.slice(part, 1000)
                at = rows.schema.get_field_index(text_col)
                texts, counts = [], []
                for text in rows.column(at).to_pylist():
                    found: dict[str, int] = {}
                    if text and HINT.search(text):
                        text, found = hide(text, secret_key)
                    texts.append(text)
                    counts.append(list(found.items()))
                columns = [c for name, c in zip(rows.schema.names, rows.columns) if name != out]
                names = [name for name in rows.schema.names if name != out]
                columns[names.index(text_col)] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.map_(pa.string(), pa.int32()))], [*names, out])

    kept = docs.drop(out)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, {out} map<string,int>")
