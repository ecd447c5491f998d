"""Conversations brought back to a legal order of roles by the cheapest edits.

A legal conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
A generalised LR parser reads the turns: at any turn several edits are possible, so it follows many
stacks at once, which share their lower part. Stacks with equal tops go on alike, so only the best of
them stays: the cheapest, and of equally cheap ones the first by its edits' letters. Of two such lists of
edits over the same turns none begins with the other, so the choice holds whatever follows.

The parser can start at any top. Turns are therefore read in short stretches by many tasks, each from
every top, and the stretches of a conversation are joined in a tree.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallyport.llm.scratch import stored

#: Tops of the stacks: nothing yet, a system turn, a user turn that waits for its answer, whole pairs.
START, SYSTEM, USER, PAIRS = range(4)
#: The top after a turn whose role begins with the letter.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
LEGAL_ENDS = START, PAIRS
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
#: What edits cost; a kept turn that breaks off adds to it.
DELETE, REROLE, INSERT, BROKEN_OFF = 3, 2, 2, 1
#: Binary digits of the number of turns in a stretch.
STRETCH = 12
SPACE = r"\x20\x09-\x0D"

Best = dict[int, tuple[int, str]]


def with_inserts(tops: Best) -> Best:
    """The best way to each top, turns inserted after it included."""
    tops, waiting = dict(tops), list(tops)
    while waiting:
        top = waiting.pop()
        for role in "ua":
            after, way = NEXT.get((top, role)), (tops[top][0] + INSERT, tops[top][1] + "I")
            if after is not None and (after not in tops or way < tops[after]):
                tops[after] = way
                waiting.append(after)
    return tops


def read_turn(tops: Best, initial: str, fault: str) -> Best:
    """The best way to each top after one more turn."""
    found: Best = {}
    for top, (cost, audit) in with_inserts(tops).items():
        ways = [(top, cost + DELETE, audit + "D")]
        if fault not in "bd":
            stays = cost + BROKEN_OFF * (fault == "t")
            ways += [(NEXT[top, role], stays, audit + "K") if role == initial else (NEXT[top, role], stays + REROLE, audit + "R")
                     for role in "sua" if (top, role) in NEXT and (role == initial or role != "s")]
        for after, *way in ways:
            found[after] = min(found.get(after, tuple(way)), tuple(way))
    return found


def read_stretch(initials: str, faults: str) -> list[Best]:
    """For each top to start from, the best way to each top after all turns."""
    result = []
    for start in range(4):
        tops: Best = {start: (0, "")}
        for initial, fault in zip(initials, faults):
            tops = read_turn(tops, initial, fault)
        result.append(tops)
    return result


def joined(one: list[Best], other: list[Best]) -> list[Best]:
    """Two neighbouring stretches as one."""
    result = []
    for tops in one:
        found: Best = {}
        for top, (cost, audit) in tops.items():
            for after, (more, rest) in other[top].items():
                way = cost + more, audit + rest
                found[after] = min(found.get(after, way), way)
        result.append(found)
    return result


def edits_of(audit: str, initials: str) -> str:
    """What happens to each turn: k(ept), d(eleted) or its new role, u or a; U and A are inserted turns."""
    top, turn, edits = START, 0, []
    for action in audit:
        role = "a" if top == USER else "u"
        if action == "K":
            role = initials[turn]
        if action != "D":
            top = NEXT[top, role]
        edits.append({"K": "k", "D": "d", "R": role, "I": role.upper()}[action])
        turn += action != "I"
    return "".join(edits)


def _read(batches):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("top", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        ways = [[dict(start=start, top=top, cost=cost, audit=audit) for start, tops in enumerate(read_stretch(*turns))
                 for top, (cost, audit) in tops.items()]
                for turns in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], names=[*batch.schema.names, "ways"])


def _repair(batches):
    """Per conversation its cheapest edits, and what they do to the turns of each stretch."""
    stretch_edits = pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        rows = []
        for stretches in batch.column("stretches").to_pylist():
            read = []
            for stretch in stretches:
                ways: list[Best] = [{} for _ in range(4)]
                for way in stretch["ways"]:
                    ways[way["start"]][way["top"]] = way["cost"], way["audit"]
                read.append(ways)
            while len(read) > 1:
                read = [joined(*read[k:k + 2]) if k + 1 < len(read) else read[k] for k in range(0, len(read), 2)]
            ends = with_inserts(read[0][START])
            cost, audit = min(ends[top] for top in LEGAL_ENDS if top in ends)
            initials, faults = ("".join(s[name] for s in stretches) for name in ("initials", "faults"))
            edits, at, parts = edits_of(audit, initials), 0, []
            for stretch in stretches:
                start, left = at, len(stretch["initials"])
                while left:
                    left -= edits[at].islower()
                    at += 1
                parts.append({"first": stretch["first"], "edits": edits[start:at]})
            parts[-1]["edits"] += edits[at:]
            counts = Counter(faults)
            illegal = sum(pair not in LEGAL_PAIRS for pair in zip(initials, initials[1:]))
            rows.append((counts["b"], counts["d"], counts["t"], illegal, cost, audit, parts))
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [*[pa.int64()] * 5, pa.string(), stretch_edits]
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                         names=["conversation", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"])


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: b(lank), d(uplicate), t(runcated) or - for none."""
    return (F.when(~text.rlike(f"[^{SPACE}]"), "b").when(repeated, "d")
            .when(text.rlike(rf"[^.!?{SPACE}][{SPACE}]*+\z"), "t").otherwise("-"))


class Repair:
    """The repair of all conversations in a table of turns.

    ``conversations`` has one row per conversation: id_col, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate``, ``truncated`` (turns by their first fault), ``illegal`` (neighbours
    whose roles do not follow each other), ``cost`` and ``audit``, the letters of the cheapest edits: K(eep),
    R(erole), D(elete), I(nsert). ``turns`` are the repaired turns: id_col, ``at`` and ``step`` (their order),
    role and text; inserted turns have an empty text.

    Turns come by number, those without one first, and equal numbers by role and text. A null role or text
    is empty, a null id is an id of its own. A role counts by its first letter. Blank turns and those whose
    role and text stood earlier in the conversation always go. The letters and the order of one conversation's
    edits must fit into a row; its texts need not.
    """

    def __init__(self, table: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text"):
        self.id_col = id_col
        key = table.select(F.col(id_col).alias("conversation")).schema[0]
        kind = f"conversation {key.dataType.simpleString()}"
        rows = table.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                            *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
        ordered = stored(rows.orderBy("conversation", F.asc_nulls_first("turn"), "role", "text")
                         .withColumn("at", F.monotonically_increasing_id()))

        # A turn repeats an earlier one if it is not the first with its role and text.
        said = F.sha2(F.concat_ws(":", F.coalesce(F.col("conversation").cast("string"), F.lit("-")), F.length("role"), "role", "text"), 256)
        marked = ordered.select("conversation", "at", "role", "text", said.alias("said"))
        repeated = stored(marked.groupBy("said").agg(F.min("at").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"))
        initial = F.substring("role", 1, 1)
        turns = marked.join(repeated, "said", "left").select(
            "conversation", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
            fault(F.col("text"), F.coalesce(F.col("at") > F.col("earliest"), F.lit(False))).alias("fault"))
        letters = lambda name: F.array_join(F.transform("turns", lambda turn: turn[name]), "")
        stretches = (turns.groupBy("conversation", F.shiftright("at", STRETCH).alias("stretch"))
                     .agg(F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("turns"))
                     .select("conversation", F.col("turns")[0]["at"].alias("first"), letters("initial").alias("initials"),
                             letters("fault").alias("faults")))
        read = stretches.mapInArrow(_read, f"{kind}, first long, initials string, faults string, "
                                           "ways array<struct<start:int,top:int,cost:long,audit:string>>")
        whole = read.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("first", "initials", "faults", "ways"))).alias("stretches"))
        repaired = stored(whole.mapInArrow(_repair, f"{kind}, blank long, duplicate long, truncated long, illegal long, cost long, "
                                                    "audit string, parts array<struct<first:long,edits:string>>"))

        span = ordered.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
        self.conversations = (repaired.join(span.withColumnRenamed("conversation", "_same"), F.col("conversation").eqNullSafe(F.col("_same")))
                              .select(F.col("conversation").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

        edits = (repaired.select(F.explode("parts").alias("part"))
                 .select("part.first", F.posexplode(F.regexp_extract_all("part.edits", F.lit("[UA]*[kdua](?:[UA]+$)?"), F.lit(0))).alias("turn", "edit"))
                 .select((F.col("first") + F.col("turn")).alias("at"), "edit"))
        steps = F.transform(F.filter(F.split("edit", ""), lambda step: ~step.isin("", "d")), lambda step: F.struct(
            F.when(step == "k", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"),
            F.when(step.isin("U", "A"), "").otherwise(F.col("text")).alias("text")))
        self.turns = (ordered.join(edits, "at").select(F.col("conversation").alias(id_col), "at", F.posexplode(steps).alias("step", "turn"))
                      .select(id_col, "at", "step", "turn.role", "turn.text"))

    def digests(self) -> DataFrame:
        """(id_col, sha256) of each conversation that has turns left: ``role:text`` joined by line ends.

        The turns of a conversation pass a task one after another; none is held.
        """
        kind = self.turns.schema[self.id_col].dataType.simpleString()
        lines = self.turns.repartition(self.id_col).sortWithinPartitions(self.id_col, "at", "step")
        return (lines.select(F.col(self.id_col).alias("conversation"), F.concat("role", F.lit(":"), "text").alias("line"))
                .mapInArrow(_digests, f"conversation {kind}, sha256 string").withColumnRenamed("conversation", self.id_col))


def _digests(batches):
    current, digest = None, None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], batch.schema.field(0).type),
                                           pa.array([d.hexdigest() for _, d in found], pa.string())], names=["conversation", "sha256"])

    for batch in batches:
        found = []
        for conversation, line in zip(*[column.to_pylist() for column in batch.columns]):
            if digest and conversation == current:
                digest.update(b"\n" + line.encode())
                continue
            if digest:
                found.append((current, digest))
            current, digest = conversation, hashlib.sha256(line.encode())
        yield rows(found)
    if digest:
        yield rows([(current, digest)])
