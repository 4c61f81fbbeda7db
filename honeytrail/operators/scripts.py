"""Attackers' scripts that are versions of one another.

What changes between versions are addresses, file names, payloads and the safety nets around a
command; what stays is which programs run after which.  So a script is reduced to its steps, the names
of the programs that it starts.  Steps that only print or filter text don't count, and a program that is
tried in several ways is one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeytrail.operators.graph import connected_components
from honeytrail.sources.scratch import stored

# Programs and shell words that print, filter or steer, but do nothing of their own.
PASSIVE = ["awk", "case", "cut", "do", "done", "echo", "egrep", "elif", "else", "esac", "exit", "export", "false", "fi", "for", "grep", "head",
           "if", "printf", "read", "sed", "set", "sleep", "sort", "tail", "test", "then", "tr", "true", "uniq", "wc", "while", "xargs"]
# Words that only start the program named after them.
STARTERS = ["busybox", "command", "do", "else", "env", "exec", "nohup", "sudo", "then", "time"]
# A script that the attacker brought along, whatever its name.
OWN_FILE = "<file>"


def script_steps(command: Column) -> Column:
    """The programs that a shell text starts, in order, each run of the same one once."""
    plain = F.regexp_replace(command, r"'[^']*'", "''")
    parts = F.split(plain, r"\$\(|[;|&\n\r(){}`]+")
    bare = F.transform(parts, lambda p: F.regexp_replace(F.trim(p), rf"^(?:(?:[^\s/]*/)*(?:{'|'.join(STARTERS)})\s+|\w+=\S*\s*)+", ""))
    words = F.transform(bare, lambda p: F.regexp_extract(p, r"^[^\s<>\"'$\[\]]+", 0))
    own = r"^(?:\.|/tmp|/var|/dev|/home|/root|~).*/|\.(?:sh|py|pl|elf|bin)\z"
    names = F.transform(words, lambda w: F.when(w.rlike(own), F.lit(OWN_FILE)).otherwise(F.regexp_extract(w, r"[^/]*\z", 0)))
    steps = F.filter(names, lambda w: w.rlike(r"^[A-Za-z_<][\w.+<>-]*\z") & ~w.isin(PASSIVE))
    return F.filter(F.transform(steps, lambda w, i: F.when((i == 0) | (w != F.get(steps, i - 1)), w)), lambda w: w.isNotNull())


def _pairs(steps: Column) -> Column:
    """A hash for each step with the one after it."""
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 2), lambda i: F.xxhash64(F.get(steps, i), F.get(steps, i + 1)))


def _winnowed(hashes: Column, window: int) -> Column:
    """The least hash of every ``window`` neighbours: equal runs of neighbours always share one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - window + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.array_min(F.slice(hashes, at, window))))


def script_families(commands: DataFrame, least_steps: int = 3, contained: float = 0.6) -> DataFrame:
    """Each script of at least ``least_steps`` steps with its family: ``family, scripts, command, steps, executions, sessions``.

    Two scripts belong together if they share a run of three steps and at least the share ``contained``
    of the shorter one's pairs of neighbouring steps; families close over such links.  ``family`` is the
    least of their steps, ``scripts`` the number of different texts.  Scripts with equal steps are
    compared as one, so a thousand downloads that differ in address and file name are a single node.
    """
    texts = commands.filter("command IS NOT NULL").groupBy("command").agg(F.count(F.lit(1)).alias("executions"), F.count_distinct("session_id").alias("sessions"))
    texts = texts.withColumn("parts", script_steps(F.col("command"))).filter(F.size("parts") >= least_steps)
    texts = stored(texts.select("command", "parts", F.array_join("parts", " > ").alias("steps"), "executions", "sessions"), "scripts")
    shapes = texts.select("steps", "parts").distinct().select("steps", F.array_distinct(_pairs(F.col("parts"))).alias("pairs"), _winnowed(_pairs(F.col("parts")), 2).alias("prints"))
    one = shapes.select(F.col("steps").alias("a"), F.col("pairs").alias("a_pairs"), F.explode("prints").alias("print"))
    two = shapes.select(F.col("steps").alias("b"), F.col("pairs").alias("b_pairs"), F.explode("prints").alias("print"))
    shared = F.size(F.array_intersect("a_pairs", "b_pairs")) / F.least(F.size("a_pairs"), F.size("b_pairs"))
    links = one.join(two, "print").filter((F.col("a") <= F.col("b")) & (shared >= contained)).select("a", "b")
    families = stored(connected_components(links).select(F.col("node").alias("steps"), F.col("component").alias("family")), "families")
    members = texts.join(families, "steps")
    return members.join(members.groupBy("family").agg(F.count(F.lit(1)).alias("scripts")), "family").select("family", "scripts", "command", "steps", "executions", "sessions")
