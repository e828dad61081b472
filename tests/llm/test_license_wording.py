"""Licences that share wording, and sentences that deny a licence."""

import pytest

from linealign.llm.license_scan import find_notices

OPENING = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""


def _names(text):
    return {notice[0] for notice in find_notices(text)}


def test_bsd_licences_with_two_and_three_clauses():
    assert _names(OPENING + DISCLAIMER) == {"BSD-2-Clause"}
    assert _names(OPENING + THIRD + DISCLAIMER) == {"BSD-3-Clause"}
    assert _names("Released under the BSD 2-Clause License.") == {"BSD-2-Clause"}
    assert _names("Released under the BSD 3-Clause License.") == {"BSD-3-Clause"}


@pytest.mark.parametrize("text", [
    "This tool is not released under the MIT License.", "It was never released under the MIT License.",
    "The code is no longer available under the MIT License.", "It isn't licensed under CC BY 4.0.",
    "This is not under the MIT License.",
])
def test_denied_licences_do_not_count(text):
    assert _names(text) == set()


@pytest.mark.parametrize("text", [
    "It is not only released under the MIT License.", "It is not free of bugs. Released under the MIT License.",
    "Do not panic: released under the MIT License.",
])
def test_other_negations_leave_a_licence(text):
    assert _names(text) == {"MIT"}
