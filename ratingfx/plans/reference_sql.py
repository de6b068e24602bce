"""Reference SQL (DuckDB dialect) for checking the jobs on small data.

Each ``<step>.sql`` file beside this module is the body of one named step over
the input tables (``ratings``, ``films``, ``rating_lines``, ``film_lines``, ``rating_feed``)
or over earlier steps. ``compose`` chains the steps a query needs into one
``WITH`` statement. The SQL states what a job returns in the most direct way,
for example by repeating the train rows once per penalty; it is a test oracle,
not the way the jobs compute.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Each step and the steps it reads, in dependency order.
STEPS = {
    "valid_ratings": (),
    "enriched_ratings": ("valid_ratings",),
    "outer_split": ("enriched_ratings",),
    "modelling_splits": ("outer_split",),
    "train_grid_effects": ("modelling_splits",),
    "tuning_curves": ("modelling_splits", "train_grid_effects"),
    "chosen_penalties": ("tuning_curves",),
    "final_model_effects": ("modelling_splits", "chosen_penalties"),
    "final_predictions": ("final_model_effects", "modelling_splits"),
    "parsed_rating_lines": (),
    "parsed_film_lines": (),
    "merged_catalogue": ("parsed_film_lines",),
}


def step_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _closure(needed: tuple[str, ...]) -> list[str]:
    out: list[str] = []

    def visit(step: str) -> None:
        for dep in STEPS[step]:
            visit(dep)
        if step not in out:
            out.append(step)

    for step in needed:
        visit(step)
    return out


def compose(select: str, *steps: str) -> str:
    """``select`` preceded by the ``WITH`` clauses of ``steps`` and their inputs."""
    order = _closure(tuple(steps))
    if not order:
        return select
    ctes = ",\n".join(f"{name} AS (\n{step_sql(name)}\n)" for name in order)
    body = select.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
