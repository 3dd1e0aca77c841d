"""Jobs that compose operators and models into pipelines that read and write workspace tables."""
