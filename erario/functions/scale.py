"""Display scales for dashboard figures."""

from __future__ import annotations

# Scale name -> (divisor, unit label).
SCALES = {
    "unidade": (1.0, "R$"),
    "mil": (1e3, "R$ mil"),
    "milhões": (1e6, "R$ mi"),
    "bilhões": (1e9, "R$ bi"),
}


def scale_of(name: str) -> tuple[float, str]:
    """Divisor and unit label of a scale name."""
    try:
        return SCALES[name]
    except KeyError:
        raise ValueError(f"unknown scale {name!r}; expected one of {sorted(SCALES)}") from None
