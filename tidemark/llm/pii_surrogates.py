"""Personal data replaced by made-up data of the same kind.

Mail addresses, telephone numbers, card numbers, IP addresses, secrets and names
behind a title are found by their form.  Each gets a surrogate drawn with a secret
key, which keeps what readers and models rely on: the format of a number, letter
case and script, the gender of a name.  A name found behind a title is replaced
wherever the text mentions it, with or without the title.  The same value has the same surrogate in
every document, and two values never share one: surrogates that collide with each
other or with a real value are drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.work_tables import written
from tidemark.llm.workers import map_batches

MOST_DRAWS = 60

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# The first four digits of card numbers that begin with 2: 2221 to 2720.
_TWO = r"2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)"
_FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Doña|г-жа|госпожа"
_MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Don|г-н|господин"
_NAME = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+"
_FOUND = re.compile(
    rf"""(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*["']?(?P<secret>[^\s"',;]{{8,}})
    |(?P<key>\bAKIA[0-9A-Z]{{16}}\b)
    |(?P<mail>[A-Za-z0-9][\w.+-]*@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d))
    |(?P<phone>\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?\d{{2,4}}){{2,4}}(?!\d)|(?<!\d)\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}(?!\d)
        |(?<![^\W_])(?<!\d[.-])(?:1[ .-])?\d{{3}}(?P<between>[ .-])\d{{3}}(?P=between)\d{{4}}(?![ .-]?\d))
    |(?P<card>(?<![\d.-])(?:(?:[3-6]\d{{3}}|{_TWO})(?:[ -]?\d{{4}}){{2}}[ -]?\d{{1,7}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}})(?![\d-]))
    |\b(?:(?:{_FEMALE})(?P<she>)|(?:{_MALE})(?P<he>))\.?[ ](?P<name>{_NAME}(?:[ ]{_NAME})?)""",
    re.VERBOSE,
)
_NAME_WORD = re.compile(rf"\b{_NAME}\b")
_NAME_KINDS = ("she", "he", "family")
# No personal data is without one of these.
_HINT = re.compile(r"[0-9@=:]|\b(?:%s|%s)\b" % (_FEMALE, _MALE))

# Syllables from which given names of either gender and family names are made, by script.
_SYLLABLES = {
    "latin": {"begin": "Al Ber Cor Da El Fa Gi Har Jo Ka Le Ma Ni Or Pe Ro Sa Te Vi Wa", "middle": "ba di fe go la me ni ra so ti",
              "she": "a ia ina ella ette", "he": "o on an er us", "family": "berg dal field mann moor sen son stein ton wald"},
    "cyrillic": {"begin": "Ал Бо Ве Га Да Ев Жа Ив Ка Ла Ма Ни Ол Па Ро Са Та Фе Юл Яр", "middle": "ба ди ва го ла ме ни ра со ти",
                 "she": "а ия ина", "he": "н р слав", "family": "ов ев ин ский енко"},
}


def find_personal_data(text: str) -> Iterator[tuple[int, int, str]]:
    """Begin, end and kind of each value, in order; the parts of a name are values of their own."""
    if not _HINT.search(text):
        return
    found, names = [], {}
    for match in _FOUND.finditer(text):
        kind = match.lastgroup
        if kind != "name":
            found.append((match.start(kind), match.end(kind), kind))
            continue
        given = "she" if match["she"] is not None else "he"
        parts = list(re.finditer(r"\S+", match["name"]))
        for part, kind in zip(parts, (given, "family") if len(parts) == 2 else ("family",)):
            begin = match.start("name")
            found.append((begin + part.start(), begin + part.end(), kind))
            names.setdefault(known_as(kind, part[0]), kind)
        if len(parts) == 2:
            names.setdefault(tuple(known_as(given, part[0]) for part in parts), given)
    at = 0
    for value in found:
        if names:
            yield from _mentions(text, at, value[0], names)
        yield value
        at = value[1]
    if names:
        yield from _mentions(text, at, len(text), names)


def _mentions(text: str, begin: int, end: int, names: dict) -> Iterator[tuple[int, int, str]]:
    """Where a part of a text mentions the names; within a full name, that name tells the kinds of its words."""
    family_at = -1
    for word in _NAME_WORD.finditer(text, begin, end):
        name = known_as("family", word[0])
        if name not in names:
            continue
        kind = "family" if word.start() == family_at else names[name]
        after = _NAME_WORD.match(text, word.end() + 1, end) if text.startswith(" ", word.end()) else None
        if after and (given := names.get((name, known_as("family", after[0])))):
            kind, family_at = given, after.start()
        yield word.start(), word.end(), kind


def known_as(kind: str, written_as: str) -> str:
    """The value that decides on the surrogate: a name is the same one in capitals."""
    return written_as.capitalize() if kind in _NAME_KINDS else written_as


def surrogate(key: bytes, kind: str, value: str, draw: int) -> str:
    """A made-up value of the same kind; every draw gives another one."""
    seed = hmac.new(key, f"{kind}\0{value}\0{draw}".encode(), hashlib.sha512).digest()
    numbers = int.from_bytes(seed, "big")

    def pick(count: int) -> int:
        nonlocal numbers
        if numbers < count:
            numbers = int.from_bytes(hashlib.sha512(seed + value.encode()).digest(), "big")
        numbers, found = divmod(numbers, count)
        return found

    if kind in _NAME_KINDS:
        parts = {k: v.split() for k, v in _SYLLABLES["cyrillic" if re.search("[а-яА-Я]", value) else "latin"].items()}
        middle = [parts["middle"][pick(10)] for _ in range((kind == "family") + draw // 4)]
        return "".join([parts["begin"][pick(20)], *middle, parts[kind][pick(len(parts[kind]))]])
    if kind == "ip":
        return ".".join(str(1 + pick(254)) for _ in range(4))
    kept = {"mail": r"@|\.[\w-]+\.[\w-]+$", "phone": r"^(?:\+\d{1,3}|1)(?=[ .(-])", "card": r"^(?:2\d{3}|\d)", "key": "^AKIA"}.get(kind)
    fixed = {i for m in re.finditer(kept, value) for i in range(*m.span())} if kept else set()
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+", value)
    out = []
    for i, c in enumerate(value):
        if i in fixed:
            out.append(c)
        elif hexadecimal:
            out.append("0123456789abcdef"[pick(16)])
        elif c.isdigit():
            out.append(str(pick(10)))
        elif c.isalpha():
            letter = chr(ord("a") + pick(26))
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    made = "".join(out)
    return _same_check_digit(value, made) if kind == "card" else made


def _luhn(digits: str) -> int:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _same_check_digit(card: str, made: str) -> str:
    """A card number whose check digit was right gets one that is right as well."""
    if _luhn(re.sub(r"\D", "", card)):
        return made
    rest = _luhn(re.sub(r"\D", "", made[:-1] + "0"))
    return made[:-1] + str(-rest % 10)


def _draw_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """A surrogate of its own for each distinct (kind, value)."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)))
            made = pa.array([surrogate(key, *row) for row in rows], pa.string())
            yield pa.record_batch([*batch.columns, made], names=["kind", "value", "draw", "surrogate"])

    schema = "kind string, value string, draw int, surrogate string"
    real = values.select("kind", F.col("value").alias("surrogate"))
    settled, open_ = None, values.withColumn("draw", F.lit(0))
    for _ in range(MOST_DRAWS):
        drawn = map_batches(open_.select("kind", "value", "draw"), draw, schema).withColumn("old", F.lit(False))
        if settled is not None:
            drawn = drawn.union(settled.withColumn("old", F.lit(True)))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy(F.desc("old"), "value")) == 1
        taken = real.withColumn("taken", F.lit(True))
        drawn = written(drawn.withColumn("first", first).join(taken, ["kind", "surrogate"], "left"), "surrogates")
        good = F.col("first") & F.col("taken").isNull()
        settled = drawn.where(good).select("kind", "value", "draw", "surrogate")
        open_ = drawn.where(~good).withColumn("draw", F.col("draw") + 1)
        if open_.isEmpty():
            return settled
    raise RuntimeError("too few surrogates of some kind for the number of values")


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every whole text with its personal data replaced.

    Returns the key with ``text`` and ``n_replaced``.  Who knows ``secret`` can
    recompute surrogates, so keep it out of the data's reach; the same secret and
    corpus give the same surrogates.  Null and empty texts become empty ones.  Rows
    without a key and rows that repeat one are handled each; other columns are ignored.
    """
    secret = secret.encode()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, content in enumerate(batch.column(0)):
                content = content.as_py() or ""
                for kind, value in sorted({(kind, known_as(kind, content[a:b])) for a, b, kind in find_personal_data(content)}):
                    rows.append(row)
                    found.append((kind, value))
            kinds, values = zip(*found) if found else ((), ())
            columns = [batch.column(1).take(pa.array(rows, pa.int64())), pa.array(kinds, pa.string()), pa.array(values, pa.string())]
            yield pa.record_batch(columns, names=["row", "kind", "value"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for content, made in zip(batch.column(1), batch.column(2)):
                content, made = content.as_py() or "", made.as_py()
                out, at, count = [], 0, 0
                if made:
                    known = {(m["kind"], m["value"]): m["surrogate"] for m in made}
                    for begin, end, kind in find_personal_data(content):
                        value = content[begin:end]
                        new = known[kind, known_as(kind, value)]
                        out += [content[at:begin], new.upper() if kind in _NAME_KINDS and value.isupper() else new]
                        at, count = end, count + 1
                texts.append("".join([*out, content[at:]]))
                counts.append(count)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=[key, "text", "n_replaced"])

    kind = docs.schema[key].dataType.simpleString()
    # Surrogates come back to the rows by a hash of what the rows hold, since ids may be
    # missing or repeated.  Rows that share a hash see each other's surrogates, which
    # changes nothing: a value has the same one everywhere.
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    found = written(map_batches(rows.select("text", "row"), find, "row bigint, kind string, value string"), "personal-data")
    made = _draw_surrogates(found.select("kind", "value").distinct(), secret)
    of_text = found.distinct().join(made, ["kind", "value"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("made")
    )
    return map_batches(
        rows.join(of_text, "row", "left").select("id", "text", "made"), replace, f"`{key}` {kind}, text string, n_replaced bigint"
    )
