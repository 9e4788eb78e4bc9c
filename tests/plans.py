"""Reading physical plans the way a user does: through explain()."""

import contextlib
import io


def plan_text(df, mode="formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
