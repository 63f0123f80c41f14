"""Other ways to write emails, IP addresses, card and phone numbers.

People space out or bracket such data, or leave out a country code. Fixed patterns miss these forms, so the
tagger learns them from known spans written anew.
"""

import random
import zlib


def _email(part: str, rng: random.Random) -> str:
    name, domain = part.split("@", 1)
    return rng.choice([f"{name} @ {domain}", f"{name}[@]{domain}", f"{name}(@){domain}",
                       f"{name}@{domain.replace('.', '[.]')}", f"{name}@{domain.replace('.', ' . ')}"])


def _ip(part: str, rng: random.Random) -> str:
    return part.replace(".", rng.choice([" . ", "[.]", "(.)", ". "]))


def _card(part: str, rng: random.Random) -> str:
    digits = "".join(c for c in part if c.isdigit())
    return rng.choice([".", "/", "_", "  ", " - "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))


def _phone(part: str, rng: random.Random) -> str:
    digits = "".join(c for c in part if c.isdigit())
    country, area, first, last = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}",
                       f"00{country} {area} {first} {last}", f"+{country}/{area}/{first}/{last}"])


_WRITERS = (_email, _ip, _card, _phone)


def rewritten(text: str, spans: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int, int]]]:
    """``text`` with its ``spans`` (start, end, kind number; sorted) written in other ways, and their new places.

    Of overlapping spans only the first is kept as one. The same text always gives the same result.
    """
    rng = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    parts, moved, at, length = [], [], 0, 0
    for start, end, kind in spans:
        if start >= at:
            new = _WRITERS[kind](text[start:end], rng)
            length += start - at
            parts += [text[at:start], new]
            moved.append((length, length + len(new), kind))
            length, at = length + len(new), end
    return "".join([*parts, text[at:]]), moved
