from factorloom.cli import main

main()
