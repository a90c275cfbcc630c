"""Secrets that stand after a name and ``=``, or after another long string."""

import pytest

from farebox.llm.secret_scan import find_secrets

# All credentials in these texts are made up for the tests.
VALUE = "Q7fZk2LmX9vRt4WbYc8NpD3s"


@pytest.mark.parametrize("before", [
    "AWS_SECRET_ACCESS_KEY=", "export PRIVATE_KEY=", "db_pwd=", "https://a.example/x?auth=", "mode=fast_auth=",
    "the token example-placeholder "])
def test_values_after_names_and_failed_candidates(before):
    text = f"{before}{VALUE} and more"
    assert [(kind, text[a:b]) for kind, a, b in find_secrets(text)] == [("novel", VALUE)]


def test_names_alone_and_other_lines_are_no_secrets():
    assert find_secrets(f"size={VALUE}") == find_secrets(f"auth\nsize={VALUE}") == []
    assert find_secrets("private_key=your_key_here_changeme_0123456789") == []
