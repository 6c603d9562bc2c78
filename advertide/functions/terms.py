"""Term lists used to score and tag messages."""

from dataclasses import dataclass

# Phrases that signal hiring intent, in keyword output order.
INTENT_TERMS = (
    "job opening",
    "hiring",
    "recruitment",
    "looking for",
    "#jobopening",
    "#job",
    "#hiring",
    "#recruit",
)

# Roles and technologies that identify a job's topic, in keyword output order.
TOPIC_TERMS = (
    "developer",
    "tester",
    "devops",
    "software",
    "hardware",
    "python",
    ".net",
    "java",
    "react",
    "angular",
    "frontend",
    "backend",
    "web develop",
    "chip design",
    "vlsi",
    "data science",
    "data engineer",
    "ci/cd",
    "spark",
    "apache",
    "kafka",
    "aws",
    "azure",
    "cloud",
    "database",
    "oracle",
    "google",
    "microsoft",
    "macos",
    "windows",
    "linux",
    "ml",
    "machinelearning",
    "machine learning",
    "ai",
)

KEYWORD_SEPARATOR = ","


@dataclass(frozen=True)
class TermLists:
    """Ordered intent and topic terms: lowercase, non-empty, comma-free and unique per list."""

    intent: tuple[str, ...] = INTENT_TERMS
    topic: tuple[str, ...] = TOPIC_TERMS

    def __post_init__(self) -> None:
        for terms in (self.intent, self.topic):
            if len(set(terms)) < len(terms):
                raise ValueError("a term may appear only once in a list")
            for term in terms:
                if not term or KEYWORD_SEPARATOR in term or term != term.lower():
                    raise ValueError(
                        f"term {term!r} is empty, has a comma or is not lower case"
                    )


DEFAULT_TERMS = TermLists()
