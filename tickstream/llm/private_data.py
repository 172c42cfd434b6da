"""Replace personal data and secrets in texts with surrogates.

An entity's surrogate follows from a keyed hash of the entity, so that it is the
same wherever the entity occurs and cannot be traced back without the key. It keeps
the entity's type and format: digits stay digits, card and account numbers keep valid check
digits, names keep gender, script and capitals. The ways of writing one entity, such as
(212) 555-0123 and 212-555-0123, get one surrogate, written each way.

Different entities stay different:

* Numbers of one length take the next number in a keyed order of all of them. This maps
  numbers one to one, however many there are, so none has to be compared with others.
  Where a corpus holds most numbers of a length, a surrogate may be another real number.
* Names, mail addresses and secrets are drawn. All distinct ones of the corpus are compared, and one
  whose surrogate is taken, or is a real entity, draws again and longer.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickstream.llm import blocks
from tickstream.llm.tables import column, stored

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
LETTER = r"[^\W\d_]"
#: Titles before a name, by gender.
FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|г-жа|госпожа"
MALE = "Mr|Herr|Monsieur|Sr|Señor|г-н|господин"
UPPER = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
#: A name: initials, capitalised words and the particles between them, as many as there are.
PART = rf"(?:{UPPER}(?:['’]{UPPER})?{LETTER}+|{UPPER}\b\.?)"
PARTICLE = r"(?:(?:van|von|vom|zu|zur|de|der|den|del|della|di|da|dos|du|la|le|las|los|ten|ter|y|e) |d['’])"
NAME = rf"{PARTICLE}{{0,3}}{PART}(?:(?:[ -]|(?<=\.)-?){PARTICLE}{{0,3}}{PART})*"

#: What may stand between two digits of a phone number.
GAP = r"(?:[ ./\u00a0\u202f-]| ?\(|\) ?)?"
#: Phone numbers with a country code; where a country's numbers have one length, no digit beyond it is taken.
ABROAD = "|".join(
    rf"(?:\+|\b00){code}(?:{GAP}\(0\))?(?:{GAP}\d){{{digits}}}(?!\d)"
    for code, digits in {"1": "10", "33": "9", "34": "9", r"[1-9]": "7,14"}.items()
)
#: Groupings within a country: North America, France, Germany, Spain.
INLAND = "|".join([
    r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}", r"[2-9]\d\d [2-9]\d\d[ .-]\d{4}",
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ -]))\d{3,5}(?:[ -]?\d{2,5}){1,2}",
    r"[6-9]\d\d(?: \d\d){3}", r"[89]\d \d{3} \d\d \d\d",
])
#: After such a word, any grouping is a phone number.
CALL = "tel|tél|téléphone|telefon|telefono|teléfono|phone|mobile|móvil|portable|handy|fax|тел|телефон"

#: Kinds of entities and their patterns, in order of precedence. Of a pattern with a group, the group is the entity.
PATTERNS = {
    "account": r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "email": r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?([^\s\"']{8,})",
    "access_key": r"\bA[KS]IA[0-9A-Z]{16}\b",
    "address": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\d)",
    "phone": rf"(?<![\w+])(?:{ABROAD}|(?:{INLAND})(?!\d)|(?i:{CALL})\b[.:]{{0,2}} ?((?:{ABROAD}|{INLAND}|\(?\d(?:{GAP}\d){{6,11}})(?!\d)))",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "female": rf"\b(?:{FEMALE})\b\.?\s({NAME})",
    "male": rf"\b(?:{MALE})\b\.?\s({NAME})",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without any of these holds no entity.
HINT = re.compile(rf"[@=:]|\d{{3}}|\d[ ./()\u00a0\u202f-]{{1,2}}\d|A[KS]IA|\b(?:{FEMALE}|{MALE})\b")

#: Syllables of surrogate names, and the endings that mark gender, by script.
SYLLABLES = {
    "latin": "bel cor dan el far gil hal jor kel lam mar nol or per ran sel tal ul ver wil".split(),
    "cyrillic": "бел вар дар ел жар зор кор лар мир нор ор пер рад сел тар ул фед хор".split(),
    "greek": "βελ γαρ δαν ελ ζαν θελ καρ λαμ μιρ νορ περ ραν σελ ταρ φιλ χαρ".split(),
}
ENDINGS = {
    ("latin", "female"): ["a", "ina", "elle"], ("latin", "male"): ["o", "an", "ert"],
    ("cyrillic", "female"): ["а", "ина", "ия"], ("cyrillic", "male"): ["ан", "ий", "ор"],
    ("greek", "female"): ["α", "ίνα", "η"], ("greek", "male"): ["ος", "ης", "ας"],
}
#: First and last letters of the scripts' blocks; basic letters come before those with accents.
INITIALS = ["AZ", "АЯ", "ΑΩ", "ÀÞ", "ĀɎ", "ͰϿ", "ЀԮ"]

#: Kinds whose surrogates are mapped one to one.
NUMBERS = {"phone", "card", "account", "social", "address"}
#: What stands before the subscriber's own digits: a country code, or the 0 of calls within a country.
PREFIX = re.compile(r"(?:\+|00)(?:\d{1,3}(?=\D)|33|34|49|\d)(?:.?\(0\))?|\(?0")


def entities(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity of a text, in order. Names are entities word by word."""
    found: list[tuple[int, int, str]] = []
    if not text or not HINT.search(text):
        return found
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        start, end = match.span(match.lastindex)
        inner = next((i for i in range(match.lastindex + 1, ENTITY.groups + 1) if match[i] is not None), None)
        if inner:
            start, end = match.span(inner)
        if kind == "card" and not checks_out(text[start:end]) or kind == "account" and remainder(text[start:end]) != 1:
            continue
        if kind in ("female", "male"):
            words = [w for w in re.finditer(LETTER + "+", text[start:end]) if w[0][0].isupper()]
            kinds = [kind] * (len(words) - 1) + ["surname"]
            found += [(start + w.start(), start + w.end(), k if len(w[0]) > 1 else "initial") for w, k in zip(words, kinds)]
        else:
            found.append((start, end, kind))
    names = {text[a:b]: k for a, b, k in found if k in ("female", "male", "surname")}
    if names:
        # The same person may be named again without a title.
        taken = {a for a, _, _ in found}
        again = re.finditer(r"\b(?:" + "|".join(map(re.escape, names)) + r")\b", text)
        found += [(m.start(), m.end(), names[m[0]]) for m in again if not any(a <= m.start() < b for a, b, _ in found) and m.start() not in taken]
    return sorted(found)


def checks_out(number: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    digits = [int(d) for d in number if d.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def remainder(account: str) -> int:
    """An IBAN modulo 97, letters counting from 10; 1 if its check digits are right."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def identity(kind: str, value: str) -> str:
    """What all ways of writing an entity have in common. Numbers are not compared and stay as they are."""
    return value.lower() if kind in ("email", "female", "male", "surname") else value


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The surrogate of an entity, written like it; other than numbers draw anew at each attempt."""
    if kind in NUMBERS:
        return _number(key, kind, value)
    return written(kind, value, _drawn(key, kind, identity(kind, value), attempt))


def written(kind: str, value: str, new: str) -> str:
    """A drawn surrogate with the capitals of the entity that it replaces."""
    if kind in ("female", "male", "surname"):
        return new.upper() if len(value) > 1 and value.isupper() else new.capitalize()
    return new


def _drawn(key: bytes, kind: str, value: str, attempt: int) -> str:
    """What an entity, given by its identity, draws at an attempt. Later draws are longer, so that there is always room."""
    draw = random.Random(hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=key).digest())
    more = attempt // 2
    if kind in ("female", "male", "surname"):
        return _name(draw, kind, value, more)
    if kind == "initial":
        return _initial(key, value)
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{_alike(draw, local + 'x' * more)}@{_alike(draw, domain.split('.')[0])}.example.{draw.choice(['com', 'net', 'org'])}"
    if kind == "access_key":
        return value[:4] + "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in value[4:])
    if re.fullmatch(r"[0-9a-f]+", value):
        return "".join(draw.choice("0123456789abcdef") for _ in range(len(value) + more))
    return _alike(draw, value + value[-1] * more)


def _number(key: bytes, kind: str, value: str) -> str:
    """Another number of the same kind and format."""
    if kind == "address":
        new = following(key, kind, int.from_bytes(map(int, value.split("."))), 1 << 32)
        return ".".join(map(str, new.to_bytes(4)))
    start, held = 0, set()
    if kind == "phone":
        start = match.end() if (match := PREFIX.match(value)) else 0
    elif kind == "account":
        start = 4
    places = [i for i in range(start, len(value)) if value[i].isdigit()]
    if kind == "phone":
        # The first digit tells mobile from fixed lines in some countries, the fourth of ten must not be 0 or 1 in others.
        held = {places[0], places[3]} if len(places) == 10 else {places[0]}
    elif kind == "card":
        # The first digit names the network, the last one is computed.
        held = {places[0], places[-1]}
    free = [i for i in places if i not in held]
    if not free:
        return value
    new = list(value)
    # Digits that stay are part of the order's name, so each choice of them has an order of its own.
    order = f"{kind} {len(places)} {''.join(value[i] for i in sorted(held)[: 1 if kind == 'card' else 2])}"
    digits = following(key, order, int("".join(value[i] for i in free)), 10 ** len(free))
    for i, digit in zip(free, f"{digits:0{len(free)}}"):
        new[i] = digit
    if kind == "card":
        new[places[-1]] = next(d for d in "0123456789" if checks_out("".join([*new[: places[-1]], d])))
    if kind == "account":
        new[2:4] = "00"
        new[2:4] = f"{98 - remainder(''.join(new)):02}"
    return "".join(new)


def following(key: bytes, order: str, value: int, size: int) -> int:
    """The number after ``value`` in a keyed order of 0 to ``size`` - 1, the first after the last.

    The order is a Feistel network over a power of four; places beyond ``size`` are passed over.
    So different numbers have different successors, and none is its own.
    """
    half = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half) - 1

    def mixed(turn: int, part: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{order}\0{turn}\0{part}".encode(), key=key, digest_size=16).digest()) & mask

    left, right = value >> half, value & mask
    for turn in range(4):
        left, right = right, left ^ mixed(turn, right)
    place = left << half | right
    while True:
        place = (place + 1) & (1 << 2 * half) - 1
        left, right = place >> half, place & mask
        for turn in reversed(range(4)):
            left, right = right ^ mixed(turn, left), left
        if (found := left << half | right) < size:
            return found


def _alike(draw: random.Random, value: str) -> str:
    """Random characters of the same classes; a number keeps a first digit other than 0."""
    out = []
    for i, c in enumerate(value):
        if c.isdigit():
            out.append(str(draw.randint(0 if i and value[i - 1].isdigit() else 1, 9)))
        elif c.isalpha():
            letter = draw.choice("abcdefghijklmnopqrstuvwxyz")
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    return "".join(out)


def _initial(key: bytes, value: str) -> str:
    """Another initial of the same script. There are too few to draw until none clash, so each takes the next in a keyed order."""
    first, last = next(ends for ends in INITIALS if ends[0] <= value <= ends[1])
    letters = [c for c in map(chr, range(ord(first), ord(last) + 1)) if c.isupper()]
    return letters[following(key, first, letters.index(value), len(letters))]


def _name(draw: random.Random, kind: str, value: str, more: int) -> str:
    script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "greek" if "Ͱ" <= value[0] <= "Ͽ" else "latin"
    stem = "".join(draw.choice(SYLLABLES[script]) for _ in range(2 + more))
    return stem + ("" if kind == "surname" else draw.choice(ENDINGS[script, kind]))


def _draws(rows: DataFrame, key: bytes) -> DataFrame:
    """Entities (kind, value, attempt) with what they draw."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, values, attempts = (batch.column(c) for c in ("kind", "value", "attempt"))
            new = [_drawn(key, *x) for x in zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())]
            yield pa.RecordBatch.from_arrays([kinds, values, attempts, pa.array(new, pa.string())], ["kind", "value", "attempt", "surrogate"])

    return rows.select("kind", "value", "attempt").mapInArrow(draw, "kind string, value string, attempt int, surrogate string")


def assign(found: DataFrame, key: bytes) -> DataFrame:
    """One surrogate for each distinct entity (kind, value), no two alike and none a real entity.

    ``value`` is an :func:`identity`, and the kinds are those that draw.
    """
    real = found.select(F.col("value").alias("surrogate")).distinct()
    table = stored(_draws(found.select("kind", "value", F.lit(0).alias("attempt")).distinct(), key), "surrogates")
    while True:
        # The entity that has drawn least often keeps a surrogate that several have drawn.
        turn = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "kind", "value"))
        judged = table.withColumn("turn", turn).join(real.withColumn("real", F.lit(True)), "surrogate", "left")
        clash = (F.col("kind") != "initial") & ((F.col("turn") > 1) | F.col("real").isNotNull())
        judged = stored(judged.withColumn("clash", clash), "surrogate-clashes")
        if judged.where("clash").isEmpty():
            return table.select("kind", "value", "surrogate")
        again = judged.where("clash").withColumn("attempt", F.col("attempt") + 1)
        table = stored(judged.where("NOT clash").select(*table.columns).unionByName(_draws(again, key)), "surrogates")


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, docs in zip(batch.column("block").to_pylist(), batch.column("docs").to_pylist()):
            texts = blocks.unpacked(docs).column("text").to_pylist()
            distinct = sorted({(kind, identity(kind, text[a:b])) for text in texts for a, b, kind in entities(text) if kind not in NUMBERS})
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([block] * len(distinct), pa.int64()),
                    "kind": pa.array([k for k, _ in distinct], pa.string()), "value": pa.array([v for _, v in distinct], pa.string()),
                }
            )


def _replace(left: pa.Table, right: pa.Table, key: bytes) -> pa.Table:
    new = {(k, v): s for k, v, s in zip(*(right.column(c).to_pylist() for c in ("kind", "value", "surrogate")))}
    out = []
    for docs in left.column("docs").to_pylist():
        table = blocks.unpacked(docs)
        texts, counts = [], []
        for text in table.column("text").to_pylist():
            spans, parts, at = entities(text), [], 0
            for start, end, kind in spans:
                value = text[start:end]
                parts += [text[at:start], _number(key, kind, value) if kind in NUMBERS else written(kind, value, new[kind, identity(kind, value)])]
                at = end
            texts.append("".join([*parts, text[at:]]) if spans else text)
            counts.append(len(spans))
        out.append(pa.table({"row": table.column("row"), "text": pa.array(texts, pa.string()), "replaced": pa.array(counts, pa.int32())}))
    return pa.concat_tables(out)


def with_surrogates(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "replaced") -> DataFrame:
    """``docs`` with every entity of its texts replaced, and the number of replacements.

    Other columns stay as they are; an input column named ``count_col`` is replaced.
    Null and empty texts stay null and empty. ``docs`` is read twice and must give its rows in one order, as
    a stored table does.
    """
    others = [c for c in docs.columns if c not in (text_col, count_col)]
    row = F.struct(*map(column, others)) if others else F.struct(F.lit(0).alias("none"))
    rows = docs.select(row.alias("row"), column(text_col).alias("text"))
    packs = blocks.packed(rows)
    found = stored(packs.mapInArrow(_found, "block long, kind string, value string"), "entities")
    answers = found.join(assign(found, key), ["kind", "value"])
    replace = lambda left, right: _replace(left, right, key)
    done = packs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(replace, StructType([*rows.schema, StructField("replaced", IntegerType())]))
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != count_col]
    return done.select(*columns, F.col("replaced").alias(count_col))
