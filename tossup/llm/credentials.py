"""Java regex fragments for detecting credentials."""

# Suffixes of variable or setting names that indicate a credential.
SENSITIVE_NAME_PATTERN = "password|passwd|pwd|secret|token|key|credentials?"
# The separator between a name and its value in common languages and configuration formats.
ASSIGNMENT_OPERATOR = r"[\"']?\]?[ \t]{0,64}+(?::=|=>|<-|[:=])[ \t]{0,64}+"
ASSIGNED_VALUE = r"[^\s\"',;]{6,}"

# Keys and tokens with a provider-specific prefix, and JSON Web Tokens.
PROVIDER_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza"
PROVIDER_KEY = (
    rf"(?:AKIA|ASIA)[A-Z0-9]{{16}}\b|(?:{PROVIDER_PREFIXES})[\w-]{{16,}}"
    r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"
)

PRIVATE_KEY_PREFIX = r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+"
PRIVATE_KEY = r"[A-Za-z0-9+/=\s]{39,}[A-Za-z0-9+/=]"

URL_PASSWORD_PREFIX = r"[a-z]{2,12}://[^\s:/@]{1,64}:"
URL_PASSWORD = r"[^\s/@]{4,256}(?=@)"
