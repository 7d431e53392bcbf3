"""Secrets are found by form and by name.  All values here are made up."""

from __future__ import annotations

import pytest

from fleetsleuth.llm.credentials import find_spans


def _found(text):
    return [(kind, text[a:b]) for a, b, kind in find_spans(text)]


def test_forms():
    text = 'é password = "abcdefghijkl" x AKIAABCDEFGHIJKLMN deadbeefdeadbeef0'
    assert _found(text) == [("assign", 'password = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "deadbeefdeadbeef0")]


def test_a_failed_match_uses_up_its_text():
    # The value of "secret" is the word "token", so no match starts there.
    assert find_spans("secret: token: abcdefghijklmnop") == []


def test_names_lead_to_literals():
    text = 'seed = "k9#Vx!27qLm$Zt4"\ncolour = "warm yellow"\ndb_passphrase = seed\nconf["signing_key"] = \'Q7!xw@9Lp#2vR\'\ntitle = "k3#Vx!27qLm$Zt4"'
    assert _found(text) == [("named", "k9#Vx!27qLm$Zt4"), ("named", "Q7!xw@9Lp#2vR")]


def test_references_are_no_secrets():
    assert find_spans("api_secret_key: ${VAULT_SECRET_KEY}\nprivate_key_path = <insert your key>\nEs war: der Schlüssel") == []


def test_only_ascii_letters_fold():
    assert _found("toKen=abcdefghijklmnop") == [("assign", "toKen=abcdefghijklmnop")]
    assert [k for k, _ in _found("to\u212aen=abcdefghijklmnop")] == []


@pytest.mark.parametrize(
    "declaration",
    [
        "db_password: str = {}",
        "db_password: Optional[Annotated[str, Field(min_length=8)]] = {}",
        "const dbPassword: string | null = {};",
        "private val dbPassword: String? = {}",
        "val dbPassword : String = {}",
        "const DB_PASSWORD: &'static str = {};",
        "var password string = {}",
        "const (\n\tdbPassword Value = {}\n)",
        "private static final String pwd = {};",
        "const char *pwd = {};",
        "static char password[32] = {};",
        "Dim password As String = {}",
        "password VARCHAR2(30) := {};",
        "else: pwd = {}",
    ],
)
def test_typed_declarations(declaration):
    assert _found(declaration.format('"Xk29fj39fk20dk"')) == [("named", "Xk29fj39fk20dk")]


def test_types_are_no_values():
    text = 'title: str = "k3#Vx!27qLm$Zt4"\npassword: str\nvar label string = "k4#Vx!27qLm$Zt4"\nsecret: string'
    assert find_spans(text) == []
    assert _found('var seed string = "k9#Vx!27qLm$Zt4"\ndb_passphrase = seed') == [("named", "k9#Vx!27qLm$Zt4")]


@pytest.mark.parametrize("secret", ["$9xK!q27LmZt4", "$ecr3tPa55!xQ", "$2b$12$N9qo8uLOickgx2ZMRZoMye", "$6$rounds=5000$k3Xq$Yw8Zr1Lp", "$apr1$k3Xq8ZrL$Yw8Zr1LpQ7vB2nM4"])
def test_secrets_may_begin_with_a_dollar(secret):
    assert _found(f"db_password = '{secret}'") == [("named", secret)]
    if "=" not in secret:
        assert _found(f"db_password: {secret}") == [("named", secret)]


@pytest.mark.parametrize(
    "reference",
    [
        '"${DB_PASSWORD_27}"',
        '"${DB_PASSWORD:-${OTHER_27}}"',
        '"$(vault-read-db/password27)"',
        '"$DB_PASSWORD_27"',
        '"$databasePassword"',
        '"$DB_USER:$DB_PASSWORD_27"',
        '"$HOME/.config/db/key27.pem"',
        "$db_password_27",
        "$this->config->dbPass27",
        "$env:DB_PASSWORD_27",
    ],
)
def test_references_begin_with_a_dollar_too(reference):
    assert find_spans(f"pwd = {reference}") == []


@pytest.mark.parametrize("pair", ["{}.pwd = {}", "{}.private-key: {}", "conf['{}.passphrase'] = {}"])
def test_names_of_any_length(pair):
    assert _found(pair.format("service.datasource." * 9 + "primary", '"k9#Vx!27qLm$Zt4"')) == [("named", "k9#Vx!27qLm$Zt4")]
