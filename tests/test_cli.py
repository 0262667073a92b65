from equimetrics.__main__ import main


def test_list_runs_without_a_session(capsys):
    assert main(["--list"]) == 0
    assert "bronze_to_silver" in capsys.readouterr().out.split()
