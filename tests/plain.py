"""Pure Python reference implementations of operators, shared by several test modules."""

import re

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def upper(text):
    return text and "".join(
        c.upper() if len(c.upper()) == 1 else c for c in text.replace("ᾳ", "ᾼ")
    )


def lower(text):
    return text and "".join("i" if c == "İ" else c.lower() for c in text)


def fnv1a(text):
    value = 0xCBF29CE484222325
    for byte in text.encode():
        value = (value ^ byte) * 0x100000001B3 % 2**64
    return str(value)


def is_sanitized_form(new, old):
    """Return whether `new` is `old` with sanitized keys. If keys collide, any of their values is accepted."""
    if isinstance(old, list) and isinstance(new, list):
        return len(new) == len(old) and all(map(is_sanitized_form, new, old))
    if not (isinstance(old, dict) and isinstance(new, dict)):
        return new == old
    sanitized_items = [
        (re.sub("[^A-Za-z0-9_]", "_", key), value) for key, value in old.items()
    ]
    matched_keys = {
        key
        for key, value in sanitized_items
        if key in new and is_sanitized_form(new[key], value)
    }
    return set(new) == matched_keys == set(dict(sanitized_items))


def keys_of(value):
    if isinstance(value, dict):
        return set(value).union(*map(keys_of, value.values()))
    return set().union(*map(keys_of, value)) if isinstance(value, list) else set()


def without_nul(value):
    if isinstance(value, dict):
        return {key: without_nul(child) for key, child in value.items()}
    if isinstance(value, list):
        return list(map(without_nul, value))
    return value.replace("\0", "") if isinstance(value, str) else value


def split_recursively(text, chunk_size, overlap):
    """Split text into chunks naively, recomputing the window length at every step."""
    separator = next((s for s in ("\n\n", "\n", " ") if s in text), "")
    join, chunks, window = separator.join, [], []
    for segment in filter(None, text.split(separator) if separator else text):
        if len(segment) >= chunk_size:
            chunks += [join(window), *split_recursively(segment, chunk_size, overlap)]
            window = []
            continue
        if len(join([*window, segment])) > chunk_size:
            chunks.append(join(window))
            while (
                len(join(window)) > overlap
                or len(join([*window, segment])) > chunk_size
            ):
                del window[0]
        window.append(segment)
    trimmed = (chunk.strip(" \t\r\n") for chunk in [*chunks, join(window)])
    return [chunk for chunk in trimmed if chunk]
