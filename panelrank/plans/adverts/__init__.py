"""Ad impression pipelines that build vocabularies, encoded files and click models from raw tab-separated logs."""
