"""Jobs that sync filter rules with the rule files, apply them and measure their results."""
