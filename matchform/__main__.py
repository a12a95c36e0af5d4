"""Entry point for ``python -m matchform`` and for ``spark-submit``."""

from matchform.cli import main

if __name__ == "__main__":
    main()
