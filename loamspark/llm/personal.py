"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the regular forms.  A linear-chain conditional random field
adds what they miss, such as a card number with a mistyped digit or a phone
number without its country code.  It reads the shapes of a token and of its
neighbours, learns from a small table of labelled lines, and labels all token
sequences of a batch together by the Viterbi algorithm.

Only the neighbourhood of digits and @ signs can hold such data, so sequences are
cut there; the whole text is searched for them.  What the field finds is kept if
it has the digits that its kind needs and overlaps no pattern's find.

Defined cases: a null or empty text holds nothing; repeated rows each get their
result; an empty table gives no rows; the input's other columns are ignored.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.llm import rawtext

#: Kinds of personal data, in the order of results.
KINDS = ("email", "ip", "card", "phone")

#: Labelled lines, all invented: what stands in brackets is data of the kind named first.
LABELLED_LINES = """
write to [email:anna.k@mail.example.org] today
[email:j_doe7@post.example.net] is my address
mail [email:info@shop.example] or visit us.
reach me: [email:sam.04 @ mail.example.com] thanks
his mail was [email:lee.12@ mail2.example.com] then
ask [email:kim@localhost] about it
server [ip:10.1.20.3] is down
from [ip:192.168.0.17], port 80
login of [ip:203.0.113.44]: ok
host [ip:198.51.100.7] answered
the host [ip:300.12.7.260] was wrong
card [card:4000123412341234] was charged
paid with [card:5100 1234 5678 9012] in May
the number [card:9914969043960559] and then
on and [card:3782 822463 10005] here
no [card:6011-0009-9013-9424].
of it [card:2719350087416812] sten
[card:1839418637171908] no con de
here. [card:1219538112535716] Then more
[card:2353820953013749] [card:4550997810720834]
IN! [card:5927243074273351]!! OF
the word. [card:2531615014589253] And
call [phone:+1 (555) 010-5254] now
tel. [phone:+44 20 7946 0018] or come by
phone [phone:(555) 010-4477] at night
ring [phone:555-010-2293] first
at [phone:+49 30 5550101]!
the and [phone:(168) 555-0154] erthe
eau [phone:1 (528) 555-0199] ere
version 4.0. of the license
license, version 2.0 or later
in 2019, 35 people came
on 2018-07-21 at 12:30 it rained
page 12 of 340
it cost 1,250.00 in all
item 7 - 9 of the list
token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
key "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" ends
id 4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e here
see section 3.2.1 for more
the years 1998 2003 2011 2015 were dry
order 48213 came on 5 May
size 120 x 80 x 45 cm
isbn 978-0-00-000000-2 was printed
row 1 2 3 4 5 6 7 8 9 10 11 12
about 15000000 people live there
meet @ noon by the door
user @river wrote this
scores 3-1, 2-2 and 4-0
from 10.5 to 12.75 percent
""".strip().splitlines()

#: Tokens on either side of a digit or @ that a sequence takes in.
REACH = 5
#: Labels: 0 for no data, then the first and the further tokens of each kind.
LABELS = 1 + 2 * len(KINDS)
#: Token places that Viterbi works on at once.
PLACES = 200_000

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
SIGNS = "0123456789@"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = (2 * int(d) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that the fixed patterns find, in time linear in the text."""
    found, free = [], 0
    for host in HOST.finditer(text):
        at = host.start()
        low = max(free, text.rfind("@", free, at) + 1)
        start = low + len(text[low:at].rstrip(LOCAL))
        if start < at:
            free = host.end()
            found.append((0, start, free))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def shape(token: str) -> str:
    """What a token looks like: its number of digits in classes, its letter case, or the sign itself."""
    if token.isdecimal():
        n = len(token)
        return "9" * n if n < 5 else "9-12" if n < 13 else "9-19" if n < 20 else "9-long"
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() else "Aa"
    return token


def sequences(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens (start, end) around digits and @ signs."""
    run: list[tuple[int, int]] = []
    before: deque[tuple[int, int]] = deque(maxlen=REACH)
    left = 0
    for token in TOKEN.finditer(text):
        span = token.span()
        if text[span[0]] in SIGNS:
            run += [*before, span]
            before.clear()
            left = REACH
        elif left:
            run.append(span)
            left -= 1
        else:
            if run:
                yield run
                run = []
            before.append(span)
    if run:
        yield run


def features(text: str, tokens: list[tuple[int, int]]) -> list[list[str]]:
    """Named features of each token: its shape and gaps, those of its neighbours, and short words before it."""
    words = [text[a:b] for a, b in tokens]
    shapes = ["", "", *map(shape, words), "", ""]
    gaps = [True, *(a > b for (_, b), (a, _) in zip(tokens, tokens[1:])), True]
    out = []
    for i, word in enumerate(words):
        two_back, back, own, ahead, two_ahead = shapes[i : i + 5]
        around = f"{gaps[i]:d}{own}{gaps[i + 1]:d}"
        out.append([f"own {around}", f"back {back} {gaps[i]:d}{own}", f"ahead {own}{gaps[i + 1]:d} {ahead}", f"both {back} {around} {ahead}", f"two back {two_back} {back} {own}", f"two ahead {own} {ahead} {two_ahead}"])
    return out


@dataclass
class Field:
    """Weights of a linear-chain conditional random field."""

    index: dict[str, int]  #: number of each feature; 0 is for unknown ones
    weights: np.ndarray  #: (feature, label)
    steps: np.ndarray  #: (label, next label)

    def numbers(self, named: list[list[str]]) -> np.ndarray:
        return np.array([[self.index.get(f, 0) for f in own] for own in named], np.int64)


def allowed_steps() -> np.ndarray:
    """0 for label pairs that may follow each other, else a prohibitive cost: only its own kind can be continued."""
    label = np.arange(LABELS)
    further = (label > 0) & (label % 2 == 0)
    ok = ~further[None, :] | (label[:, None] == label[None, :]) | (label[:, None] == label[None, :] - 1)
    return np.where(ok, 0.0, -1e4)


def parse_line(line: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Text and spans (kind, start, end) of a line marked like ``LABELLED_LINES``."""
    text, spans = "", []
    for piece in re.split(r"(\[(?:%s):[^\]]*\])" % "|".join(KINDS), line):
        mark = re.fullmatch(r"\[([a-z]+):([^\]]*)\]", piece)
        if mark:
            spans.append((KINDS.index(mark[1]), len(text), len(text) + len(mark[2])))
        text += mark[2] if mark else piece
    return text, spans


def train(labelled: Iterable[tuple[str, list[tuple[int, int, int]]]], rounds: int = 300, shrink: float = 0.02) -> Field:
    """Fits the field to labelled lines by gradient ascent on their penalised likelihood."""
    named, labels = [], []
    for text, spans in labelled:
        for tokens in sequences(text):
            named.append(features(text, tokens))
            own = np.zeros(len(tokens), np.int64)
            for kind, start, end in spans:
                inside = [i for i, (a, b) in enumerate(tokens) if a >= start and b <= end]
                own[inside] = 2 * kind + 2
                own[inside[:1]] = 2 * kind + 1
            labels.append(own)
    index = {f: i + 1 for i, f in enumerate(sorted({f for own in named for token in own for f in token}))}
    field = Field(index, np.zeros((len(index) + 1, LABELS)), np.zeros((LABELS, LABELS)))
    x = [field.numbers(own) for own in named]
    forbidden = allowed_steps()
    scale_w, scale_s = np.full_like(field.weights, 1e-8), np.full_like(field.steps, 1e-8)
    for _ in range(rounds):
        up_w, up_s = -shrink * field.weights, -shrink * field.steps
        steps = field.steps + forbidden
        for own, truth in zip(x, labels):
            score = field.weights[own].sum(axis=1)
            ahead, behind = score.copy(), np.zeros_like(score)
            for t in range(1, len(own)):
                ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + steps, axis=0)
            for t in range(len(own) - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(steps + (score[t + 1] + behind[t + 1])[None, :], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            off = -np.exp(ahead + behind - total)
            off[np.arange(len(own)), truth] += 1
            np.add.at(up_w, own, off[:, None, :])
            if len(own) > 1:
                both = ahead[:-1, :, None] + steps[None] + (score[1:] + behind[1:])[:, None, :] - total
                up_s -= np.exp(both).sum(axis=0)
                np.add.at(up_s, (truth[:-1], truth[1:]), 1)
        scale_w += up_w**2
        scale_s += up_s**2
        field.weights += 0.5 * up_w / np.sqrt(scale_w)
        field.steps += 0.5 * up_s / np.sqrt(scale_s)
        field.weights[0] = 0
    field.steps += forbidden
    return field


def viterbi(field: Field, numbers: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest labels of each sequence, computed for many sequences at a time."""
    order, out = sorted(range(len(numbers)), key=lambda i: len(numbers[i])), [np.zeros(0, np.int64)] * len(numbers)
    at = 0
    while at < len(order):
        end = at + 1  # sequences of similar length share a padded block
        while end < len(order) and len(numbers[order[end]]) * (end + 1 - at) <= PLACES:
            end += 1
        own, at = order[at:end], end
        size = np.array([len(numbers[i]) for i in own])
        score = np.zeros((size[-1], len(own), LABELS))
        for j, i in enumerate(own):
            score[: size[j], j] = field.weights[numbers[i]].sum(axis=1)
        came = np.zeros(score.shape, np.int8)
        for t in range(1, size[-1]):
            ways = score[t - 1][:, :, None] + field.steps[None]
            came[t] = ways.argmax(axis=1)
            score[t] += ways.max(axis=1)
        for j, i in enumerate(own):
            path = np.zeros(size[j], np.int64)
            path[-1] = score[size[j] - 1, j].argmax()
            for t in range(size[j] - 1, 0, -1):
                path[t - 1] = came[t, j, path[t]]
            out[i] = path
    return out


def plausible(kind: int, found: str) -> bool:
    """Whether a find has what its kind can't do without."""
    n = len(digits(found))
    return ("@" in found and len(found) > 4, n >= 4 and found.count(".") == 3, 13 <= n <= 19, 7 <= n <= 15)[kind]


def find_in(field: Field, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, by pattern) of all personal data in each text, by kind and place."""
    fixed = [by_pattern(text) for text in texts]
    runs = [(i, tokens) for i, text in enumerate(texts) for tokens in sequences(text)]
    out = [[(*span, True) for span in own] for own in fixed]
    for (i, tokens), path in zip(runs, viterbi(field, [field.numbers(features(texts[i], tokens)) for i, tokens in runs])):
        for at in np.flatnonzero(path % 2 == 1).tolist():
            end = at + 1
            while end < len(path) and path[end] == path[at] + 1:
                end += 1
            kind, start, stop = int(path[at]) // 2, tokens[at][0], tokens[end - 1][1]
            if plausible(kind, texts[i][start:stop]) and all(stop <= a or start >= b for _, a, b in fixed[i]):
                out[i].append((kind, start, stop, False))
    return [sorted(own) for own in out]


SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text); places count code points, ends are exclusive."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    sign = np.zeros(256, bool)
    sign[np.frombuffer(SIGNS.encode(), np.uint8)] = True
    shape_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = rawtext.bytes_and_offsets(batch.column("text"))
            seen = np.searchsorted(np.flatnonzero(sign[raw]), offsets)
            some = np.flatnonzero(seen[1:] > seen[:-1])
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            for i, own in zip(some.tolist(), find_in(field, batch.column("text").take(pa.array(some)).to_pylist())):
                spans[i] = [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in own]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, shape_of)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each kind the patterns find, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(docs, train(map(parse_line, LABELLED_LINES)))
    fixed = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.size(F.array_remove(F.transform(fixed, lambda s: s["kind"] != kind), True)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
