"""Reference DuckDB SQL for each job's expected output, as an independent check on the Spark code.

Each query lives in the `sql` directory next to its job, is named after the job, and reads views
named after the input tables. The queries favour obvious correctness over scalability. `{{name}}`
expands to another query, or to a shared fragment, whose name starts with an underscore.
"""

import re
from pathlib import Path


def get_specifications() -> dict[str, str]:
    """Return the fully expanded reference query for each job that has one."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {path.stem: path.read_text(encoding="utf-8").strip() for path in files}

    def expand(name: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda match: expand(match[1]), templates[name])

    return {name: expand(name) for name in templates if not name.startswith("_")}
