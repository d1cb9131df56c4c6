"""Reading physical plans the way a user does: the text printed by ``explain``."""

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
