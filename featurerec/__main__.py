"""Entry point for ``python -m featurerec``. This file can also be passed to ``spark-submit``."""

from featurerec.cli import main

if __name__ == "__main__":
    main()
