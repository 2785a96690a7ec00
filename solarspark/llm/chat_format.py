"""Conversations as training texts with a loss mask, and back.

The default template marks every turn with control strings. Texts may hold such strings themselves,
so those are escaped: a backslash after their first character keeps them apart from real marks,
and reading takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.llm.chat_template import compile_template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")

#: Users speak between [INST] marks, assistants up to </s>; other roles are named.
TEMPLATE = ("<s>{% for m in messages %}"
            "{% if m.role == 'user' %}[INST] {{ m.text | escape }} [/INST]"
            "{% elif m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}</s>"
            "{% else %}[ROLE]{{ m.role | escape }}[/ROLE]{{ m.text | escape }}</s>{% endif %}{% endfor %}")

FORMATTED = "text string, loss array<struct<start:long,end:long>>"
READ = "turns array<struct<role:string,text:string>>, loss_text string, n_chars long"


class Escaper:
    """Keeps control strings inside texts apart from real ones, reversibly.

    In a control string, and in one that has backslashes after its first character, one backslash is added there.
    """

    def __init__(self, controls: Sequence[str] = CONTROLS):
        if any(len(c) < 2 or c[1] == "\\" for c in controls):
            raise ValueError("a control string needs two characters or more, the second of them no backslash")
        forms = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in sorted(controls, key=len, reverse=True))
        self.pattern = re.compile(forms, re.DOTALL)

    def escape(self, text: str | None) -> str:
        return self.pattern.sub(lambda m: m[0][0] + "\\" + m[0][1:], text or "")

    def unescape(self, text: str) -> str:
        return self.pattern.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation with its ``messages`` in order of turn, then role and text.

    Repeated rows all stay; rows without a key make one conversation. A conversation becomes one text,
    so it has to fit into one row.
    """
    message = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
            .select("key", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages")))


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: Sequence[str] = CONTROLS, key: str = "conv_id") -> DataFrame:
    """One formatted text per conversation, with the spans that a model learns.

    ``turns`` holds ``key``, ``turn``, ``role`` and ``text``; other columns play no part. Columns: the key, ``text``
    and ``loss``, the code point spans of the template's ``generation`` blocks. A null text or role is an
    empty one; an empty table gives no rows. The filter ``escape`` treats ``controls`` in a value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": Escaper(controls).escape})
        for batch in batches:
            done = [render(messages=m) for m in batch.column("messages").to_pylist()]
            loss = pa.array([[{"start": s, "end": e} for s, e in spans] for _, spans in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([t for t, _ in done], pa.string()), loss], ["key", "text", "loss"])

    compile_template(template, {"escape": Escaper(controls).escape})  # a faulty template fails here, not in a task
    kind = turns.schema[key].dataType.simpleString()
    return conversations(turns, key).mapInArrow(run, f"key {kind}, {FORMATTED}").withColumnRenamed("key", key)


_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>|(?P<assistant>.*?)</s>", re.DOTALL)


def read_turns(text: str, escaper: Escaper) -> list[dict[str, str]]:
    """The turns of a text that the default template made."""
    turns, at = [], len("<s>")
    while at < len(text):
        m = _TURN.match(text, at)
        if not m:
            raise ValueError(f"no turn at character {at}")
        role = m.lastgroup if m.lastgroup in ("user", "assistant") else escaper.unescape(m["role"])
        turns.append({"role": role, "text": escaper.unescape(m[m.lastgroup])})
        at = m.end()
    return turns


def read_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What texts of the default template hold: turns, the text under the loss mask, and their length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escaper = Escaper()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            turns = pa.array([read_turns(t, escaper) for t in texts], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            learned = ["".join(escaper.unescape(t[s["start"] : s["end"]]) for s in loss) for t, loss in zip(texts, batch.column("loss").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), turns, pa.array(learned, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["key", "turns", "loss_text", "n_chars"])

    kind = formatted.schema[key].dataType.simpleString()
    return formatted.select(F.col(key).alias("key"), "text", "loss").mapInArrow(run, f"key {kind}, {READ}").withColumnRenamed("key", key)
