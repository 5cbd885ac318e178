"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
What they find are the seeds of a bootstrap: the words before or after a seed make a
contextual pattern, such as "card no" before a card. Patterns and the strings they
occur with (instances) form a graph. Confidence flows along its edges, from instances
to patterns and back, until no further string is found; strings that only confident patterns vouch for
are then personal data too, whatever they look like, and support further patterns.

Texts are read once; the graph holds only strings with several digits or an at sign.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.tables import id_and, map_arrow, stored
from sigfuse.llm.words import slices

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

#: Known strings that must support a pattern at least, and the confidence from which it and its instances count.
LEAST_SUPPORT = 5
CONFIDENT = 0.8
#: How much an unknown string tells against a pattern, compared with one of another kind.
#: Fixed patterns know only some identifiers, so up to about half the strings may be unknown.
DOUBT = 0.25

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Stretches that hold whole matches of the number patterns.
_NUMBERS = re.compile(r"[0-9+][0-9.\x20()-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DIGITS = re.compile(r"[0-9]+")
#: What may stand between two groups of digits of one number.
_JOINT = re.compile(r"[.\x20-]|\x20?[()-]{1,2}\x20?")
_WORD = re.compile(r"[^\W\d_]+")
_EDGES = ".,;:!?\"'()[]{}<>|$%&*#"
#: Characters of a learned identifier at most.
_LONGEST = 64


def _is_card(text: str) -> bool:
    digits = [int(c) for c in _NOT_DIGITS.sub("", text)]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in text.split("."))


def find_personal_data(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The fixed patterns' matches, and the stretches of digits around them.

    A match is the place of its kind in :data:`KINDS`, its start and its end.
    """
    found, others = [], []
    done, at = 0, text.find("@")
    while at >= 0:  # one look at each at sign, however long the run of characters before it
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            found.append((0, start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    for numbers in _NUMBERS.finditer(text):
        start, end = numbers.span()
        if end - start < 5:
            continue
        before = len(found)
        found += [(1, *m.span()) for m in _IP.finditer(text, start, end) if _is_ip(m[0])]
        if end - start >= 16:
            found += [(2, *m.span()) for m in _CARD.finditer(text, start, end) if _is_card(m[0])]
        if text[start] == "+":
            found += [(3, *m.span()) for m in _PHONE.finditer(text, start, end)
                      if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
        for _, s, e in sorted(found[before:], key=lambda m: m[1:]):
            if start < s:
                others.append((start, s))
            start = max(start, e)
        if start < end:
            others.append((start, end))
    return sorted(found), others


def _numbers(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The numbers in a stretch of digits, each with all its groups.

    A space between two groups of seven digits or more parts two numbers.
    """
    out, size = [], 0
    for group in _DIGITS.finditer(text, start, end):
        s, e = group.span()
        if out and e - out[-1][0] <= _LONGEST and _JOINT.fullmatch(text, out[-1][1], s) and not (
                text[s - 1] == " " and min(size, e - s) >= 7):
            out[-1] = (out[-1][0], e)
        else:
            opening = s > 0 and (text[s - 1] == "+" or text[s - 1] == "(" and text[e:e + 1] == ")")
            out.append((s - opening, e))
        size = e - s
    return out


def _word_at(text: str, start: int) -> tuple[int, int]:
    """The word around a place, without punctuation at its edges."""
    low, high = start, start
    while low > 0 and start - low <= _LONGEST and not text[low - 1].isspace():
        low -= 1
    while high < len(text) and high - start <= _LONGEST and not text[high].isspace():
        high += 1
    word = text[low:high]
    low += len(word) - len(word.lstrip(_EDGES))
    return low, low + len(word.strip(_EDGES))


def _joined(text: str, at: int, step: int) -> int:
    """Where the letters, digits and hyphens that touch a place end, going up or down."""
    last = at
    for k in range(at, at + step * (_LONGEST + 1), step):
        c = text[k:k + 1] if step > 0 else text[max(k - 1, 0):k]
        if c.isalnum() or c == "@":
            last = k + step
        elif c != "-":
            break
    return last


def mentions(text: str) -> list[tuple]:
    """Seeds and other numbers with five digits or more: kind (null: unknown), start, end, string, contexts.

    Letters joined to a number belong to it. A context is one or two words before
    the string or the two after it; strings with an at sign have contexts of their own.
    """
    seeds, others = find_personal_data(text)
    out = [(KINDS[kind], s, e) for kind, s, e in seeds]
    emails = [(s, e) for kind, s, e in seeds if not kind]
    starts = [s for s, _ in emails]
    edges = {place for _, *span in seeds for place in span}
    done = 0
    for stretch in others:
        for start, end in _numbers(text, *stretch):
            if start < done or sum(map(str.isdigit, text[start:end])) < 5:
                continue
            s = start if stretch[0] in edges or not text[start].isdigit() else _joined(text, start, -1)
            e = end if stretch[1] in edges else _joined(text, end, 1)
            if "@" in text[s:e]:
                s, e = _word_at(text, start)
            last = bisect_left(starts, e) - 1  # the last address that starts before the end
            if s < e <= s + _LONGEST and (last < 0 or emails[last][1] <= s):
                out.append((None, s, e))
                done = e
    rows = []
    for kind, s, e in out:
        sign = "@" if "@" in text[s:e] else "#"
        before = _WORD.findall(text[max(0, s - 80):s].lower())[-2:]
        after = _WORD.findall(text[e:e + 80].lower())[:2]
        contexts = [f"{' '.join(before[-n:])} {sign}" for n in (1, 2) if len(before) >= n]
        if len(after) == 2:
            contexts.append(f"{sign} {' '.join(after)}")
        rows.append((kind, s, e, text[s:e], contexts))
    return rows


_MENTIONS = """doc_id long, mentions array<struct<kind: string, start: long, end: long, string: string,
               contexts: array<string>>>"""


def _all_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "string", "contexts")
    kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()))))))
    for batch in batches:
        for low, high in slices(batch["text"]):
            found = [[dict(zip(names, m)) for m in mentions(t or "")]
                     for t in batch["text"].slice(low, high - low).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, high - low), pa.array(found, kind)],
                                             ["doc_id", "mentions"])


def learn_identifiers(found: DataFrame) -> DataFrame:
    """Strings that their contexts show to be personal data: ``string``, ``kind``.

    ``found`` has ``kind``, ``string`` and ``context``. A pattern is as reliable as
    the share of its kind among the strings it occurs with, where unknown strings
    weigh less (:data:`DOUBT`); a string is personal data unless all its reliable
    patterns err. What is found supports further patterns, until a round finds nothing new.
    """
    edges = stored(found.select("context", "string", "kind").distinct(), "graph")
    seeds = edges.where("kind IS NOT NULL").select("string", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = edges.where("kind IS NULL").select("context", "string")
    pairs = edges.select("context", "string").distinct()
    total = pairs.groupBy("context").agg(F.count("*").alias("total"))
    known, news = seeds, []
    while True:
        support = (pairs.join(known, "string").groupBy("context", "kind")
                   .agg(F.sum("score").alias("sum"), F.count("*").alias("support")))
        all_kinds = support.groupBy("context").agg(F.sum("support").alias("known"))
        doubts = F.lit(DOUBT) * F.greatest(F.col("total") - F.col("known"), F.lit(0))
        patterns = (support.where(F.col("support") >= LEAST_SUPPORT).join(all_kinds, "context").join(total, "context")
                    .select("context", "kind", (F.col("sum") / (F.col("known") + doubts + 1)).alias("score"))
                    .where(F.col("score") >= CONFIDENT))
        # The logarithm of the chance that all patterns err also ranks strings that are as good as certain.
        learned = (unknown.join(patterns, "context").groupBy("string", "kind")
                   .agg(F.sum(F.log(1 - F.col("score"))).alias("error"))
                   .groupBy("string").agg(F.min(F.struct("error", "kind")).alias("best"))
                   .select("string", "best.kind", (1 - F.exp("best.error")).alias("score")))
        learned = stored(learned, "learned")
        new = stored(learned.join(known.select("string"), "string", "left_anti"), "new")
        if not new.count():
            break
        news.append(new)
        known = known.union(new)
    for new in news:  # a string once found stays found
        learned = learned.union(new.join(learned, "string", "left_anti"))
    return learned.select("string", "kind")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data by document.

    Returns one row per row with an id: ``doc_id`` and ``spans``, sorted by kind
    in the order of :data:`KINDS`, then by start: ``place`` (of the kind),
    ``start``, ``end`` (code points, exclusive), ``kind`` and ``learned`` (found by
    context, not by a fixed pattern). Null texts count as empty. Only strings with
    five digits or an at sign and at most 64 characters can be learned.
    """
    docs = id_and(docs, id_col, F.col(text_col).cast("string").alias("text"))
    found = stored(map_arrow(docs, _all_mentions, _MENTIONS), "mentions")
    each = found.where(F.size("mentions") > 0).select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    learned = learn_identifiers(each.select("kind", "string", F.explode("contexts").alias("context")))
    place = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])
    span = lambda kind, new: F.struct(place[kind].alias("place"), "start", "end", kind.alias("kind"),
                                      F.lit(new).alias("learned"))
    more = (each.where("kind IS NULL").drop("kind").join(learned, "string")
            .select("doc_id", span(F.col("kind"), True).alias("span")).distinct()
            .groupBy("doc_id").agg(F.collect_list("span").alias("more")))
    fixed = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(
        place[m["kind"]].alias("place"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"),
        F.lit(False).alias("learned")))
    spans = F.when(F.col("more").isNull(), fixed).otherwise(F.concat(fixed, "more"))
    return found.join(more, "doc_id", "left").select("doc_id", F.sort_array(spans).alias("spans"))


def _redacted(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for t, learned in zip(batch[text].to_pylist(), batch["learned spans"].to_pylist()):
            spans = [(s, e, KINDS[kind]) for kind, s, e in find_personal_data(t or "")[0]]
            spans += [(x["start"], x["end"], x["kind"]) for x in learned or []]
            parts, done = [], 0
            for s, e, kind in sorted(spans):
                if s >= done:
                    parts += [t[done:s], f"[{kind}]"]
                done = max(done, e)
            texts.append("".join([*parts, t[done:]]) if parts else t)
        columns = [pa.array(texts, batch.schema.field(text).type) if name == text else batch[name]
                   for name in batch.schema.names if name != "learned spans"]
        yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "learned spans"])


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows with all personal data in their texts replaced by its kind, as in ``[email]``.

    Other columns stay as they are. In rows without an id, only what the fixed
    patterns find is replaced.
    """
    learned = F.filter("spans", lambda s: s["learned"])
    found = (personal_data(docs, id_col, text_col).select(F.col("doc_id").alias(id_col), learned.alias("learned spans"))
             .where(F.size("learned spans") > 0).dropDuplicates([id_col]))
    return map_arrow(docs.join(stored(found, "learned"), id_col, "left").select(*docs.columns, "learned spans"),
                     partial(_redacted, text=text_col), docs.schema)
