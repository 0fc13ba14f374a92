"""DuckDB statements that say what the jobs return, for comparison on small tables.

A file in `sql/` holds a job's own part and names shared steps in braces, such as
{events} or {core}. The steps lie in `sql/steps/`; those that run over and over,
a pruning round or a training epoch, are written once and repeated here.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
#: Steps that repeat, and how often. In their text, <n> is the turn from 1 and <n-1> the one before.
REPEATED = {"prune_round": 10, "epoch": 30}


def _step(name: str) -> str:
    text = expand((SQL_DIR / "steps" / f"{name}.sql").read_text().rstrip("\n"))
    turns = range(1, REPEATED.get(name, 1) + 1)
    return ",\n".join(text.replace("<n-1>", str(n - 1)).replace("<n>", str(n)) for n in turns)


def expand(text: str) -> str:
    """`text` with every step in braces written out."""
    return re.sub(r"\{(\w+)\}", lambda m: _step(m[1]), text)


def statements() -> dict[str, str]:
    """The SQL of every job that has one, by the job's name."""
    return {path.stem: expand(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))}
