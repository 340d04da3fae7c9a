from driftcut.cli import main

main()
