"""Incremental UTF-8 decoding, for byte-level tokens that may end in the middle of a character."""

# A decoder state is (continuation bytes remaining, valid range of the next byte).
_INITIAL_STATE = (0, range(0))
_CONTINUATION = range(0x80, 0xC0)

# The state after each lead byte, from the Unicode standard's table of well-formed sequences.
_STATE_AFTER_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, _CONTINUATION)),
    **dict.fromkeys(range(0xE1, 0xF0), (2, _CONTINUATION)),
    **dict.fromkeys(range(0xF1, 0xF4), (3, _CONTINUATION)),
    0xE0: (2, range(0xA0, 0xC0)),
    0xED: (2, range(0x80, 0xA0)),
    0xF0: (3, range(0x90, 0xC0)),
    0xF4: (3, range(0x80, 0x90)),
}


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes of ``data`` that form a valid but incomplete UTF-8 sequence.

    A lead byte always resets the state machine, so only the last three bytes need to be scanned.
    """
    (remaining, valid_range), consumed = _INITIAL_STATE, 0
    for byte in data[-3:]:
        if remaining and byte in valid_range:
            remaining = remaining - 1
            valid_range = _CONTINUATION
            consumed = consumed + 1
        else:
            (remaining, valid_range), consumed = (
                _STATE_AFTER_LEAD_BYTE.get(byte, _INITIAL_STATE),
                1,
            )
    return consumed if remaining else 0


class Utf8StreamDecoder:
    """Decodes byte chunks. Malformed bytes become U+FFFD, regardless of chunk boundaries."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk`` and buffer any incomplete sequence."""
        data = self._held + chunk
        boundary = len(data) - _count_incomplete_bytes(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at end of stream, treating an incomplete sequence as malformed."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
